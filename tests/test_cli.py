import pytest
from pyspark.errors import ParseException

from helpers import same_rows
from shopsight import cli
from shopsight.plans import quality
from shopsight.plans.features import read_features_csv
from shopsight.sources.warehouse import Warehouse


def test_jobs_end_to_end(spark, data_dir, scratch, capsys):
    raw = str(data_dir / "sf0.001")
    wh, feats, model, scored = (f"{scratch}/{n}" for n in ("wh", "features", "model", "scored"))
    assert cli.main(["load", "--input", raw, "--warehouse", wh]) == 0
    assert cli.main(["conform", "--warehouse", wh, "--master-root", raw]) == 0
    assert cli.main(["validate", "--warehouse", wh, "--out", f"{scratch}/quality"]) == 0
    assert cli.main(["features", "--input", raw, "--out", feats, "--as-of", "2020-01-01"]) == 0
    assert cli.main(["train", "--features", feats, "--model", model, "--max-depth", "5"]) == 0
    assert cli.main(["score", "--features", feats, "--model", model, "--warehouse", wh, "--out", scored]) == 0
    assert cli.main(["copy", "--source", wh, "--target", f"{scratch}/copy"]) == 0
    assert cli.main(["export", "--warehouse", wh, "--out", f"{scratch}/export", "--format", "json"]) == 0
    out = capsys.readouterr().out
    assert "fact_orders_final" in out and "OVERALL" in out and "TOTAL\t" in out
    w = Warehouse(spark, wh)
    assert {"fact_orders_final", "customer_risk_scores", "dim_date"} <= set(w.tables())
    assert w.read("customer_risk_scores").count() == read_features_csv(spark, feats).count()
    assert spark.read.parquet(f"{scratch}/quality/results").count() == 58


def test_warehouse_validation_equals_sheet_validation(spark, data_dir, scratch):
    raw = str(data_dir / "sf0.001")
    cli.main(["load", "--input", raw, "--warehouse", scratch])
    got = [tuple(r) for r in quality.validate_warehouse(spark, scratch)["results"].collect()]
    want = [tuple(r) for r in quality.run_validate_warehouse(spark, raw).collect()]
    assert same_rows(got, want)


# Stands in for a text model: answers questions with a fixed query and repeats names and tickets in other requests.
MODEL = """
def connect():
    def complete(prompt):
        if "Question: " in prompt:
            assert "warehouse.customer_risk_scores(customer_id string" in prompt
            return 200, "SELECT count(*) FROM warehouse.fact_support_tickets"
        name = prompt.split("Name: ")[1].splitlines()[0]
        return 200, f"about {name}" + (" late parcel" if "late parcel via" in prompt else "")
    return complete
"""


def test_ask_and_explain(spark, scratch, capsys, tmp_path):
    wh = Warehouse(spark, scratch)
    risk = [("c1", "Ada Li", "Rome", "Gold", 81.5, "High", 3, 20.0, 1, 2.0, 9), ("c2", "Bo", None, None, 1.0, "Low", 0, 0.0, 0, None, None)]
    wh.replace(spark.createDataFrame(risk, "customer_id string, name string, city string, segment string, churn_risk_score double, "
               "risk_level string, total_orders long, total_spent double, ticket_count long, avg_satisfaction double, "
               "days_since_last_order int"), "customer_risk_scores")
    wh.replace(spark.createDataFrame([("t1", "c1", "late parcel", "mail", 5.0, "open", None)],
               "ticket_id string, customer_id string, issue_type string, channel string, resolution_hours double, "
               "resolution_status string, created_at timestamp"), "fact_support_tickets")
    (tmp_path / "own_model.py").write_text(MODEL)
    spark.sparkContext.addPyFile(str(tmp_path / "own_model.py"))
    assert cli.main(["ask", "--warehouse", scratch, "--sql", "SELECT name FROM warehouse.customer_risk_scores WHERE churn_risk_score > 50"]) == 0
    assert capsys.readouterr().out == "Ada Li\n"
    assert cli.main(["ask", "--warehouse", scratch, "--question", "How many tickets?", "--model", "own_model:connect"]) == 0
    assert capsys.readouterr().out.splitlines()[1:] == ["1"]
    with pytest.raises(ParseException):  # only queries run
        cli.main(["ask", "--warehouse", scratch, "--sql", "DROP VIEW warehouse.customer_risk_scores"])
    assert cli.main(["explain", "--warehouse", scratch, "--name", "ada li", "--model", "own_model:connect"]) == 0
    assert capsys.readouterr().out == "c1\tAda Li\tRome\tGold\t200\tabout Ada Li late parcel\t\n"
