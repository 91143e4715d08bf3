from shopsight.plans import loading, transfer
from shopsight.sources.warehouse import Warehouse


def test_export_round_trips_in_every_format(spark, data_dir, scratch):
    wh_path = f"{scratch}/wh"
    loading.load_raw_sheets(spark, str(data_dir / "sf0.001"), wh_path).collect()
    wh = Warehouse(spark, wh_path)
    for fmt in ("parquet", "csv", "json"):
        manifest = {r.table_name: r for r in transfer.export_warehouse(spark, wh_path, f"{scratch}/{fmt}", fmt).collect()}
        assert set(manifest) == set(wh.tables())
        for table, row in manifest.items():
            original = wh.read(table)
            back = transfer.read_export(spark, row.path, fmt, original.schema)
            assert row.rows_exported == original.count()
            assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0, (fmt, table)


def test_copy_continues_past_a_failed_table(spark, data_dir, scratch):
    src = f"{scratch}/src"
    loading.load_raw_sheets(spark, str(data_dir / "sf0.001"), src).collect()
    report = {r.table_name: r for r in transfer.copy_warehouse(spark, src, f"{scratch}/dst").collect()}
    assert report["customer_risk_scores"].status == "failed" and report["customer_risk_scores"].rows_copied == 0
    assert report["fact_orders"].status == "ok" and report["TOTAL"].status == "failed"
    assert report["TOTAL"].rows_copied == sum(r.rows_copied for n, r in report.items() if n != "TOTAL")
    assert Warehouse(spark, f"{scratch}/dst").read("fact_orders").count() == report["fact_orders"].rows_copied
