"""Command-line entry points for the batch jobs.

    python -m shopsight.cli load      --input DIR --warehouse DIR [--format parquet|csv|json] [--batch ID]
    python -m shopsight.cli conform   --warehouse DIR --master-root DIR [--expected 20000]
    python -m shopsight.cli validate  --warehouse DIR [--out DIR]
    python -m shopsight.cli features  --input DIR --out CSV_DIR [--as-of YYYY-MM-DD]
    python -m shopsight.cli train     --features CSV_DIR --model DIR [--max-depth 12]
    python -m shopsight.cli score     --features CSV_DIR --model DIR --warehouse DIR --out CSV_DIR
    python -m shopsight.cli copy      --source DIR --target DIR
    python -m shopsight.cli export    --warehouse DIR --out DIR [--format parquet|csv|json]
    python -m shopsight.cli repair    --warehouse DIR --master-root DIR [--format parquet|csv|json]
    python -m shopsight.cli dashboard --warehouse DIR
    python -m shopsight.cli ask       --warehouse DIR (--sql QUERY | --question TEXT --model MODULE:FUNCTION)
    python -m shopsight.cli explain   --warehouse DIR --name CUSTOMER --model MODULE:FUNCTION

Each prints its report to standard output. Without ``--as-of`` the features
are computed as of the run date. ``--model`` names your own function that connects
to a text model: it takes nothing and returns a function from prompt to status code
and text. Its module must be importable on the executors (``spark-submit --py-files``).
Queries name the tables ``warehouse.TABLE``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import sys

from shopsight.session import build_session


def _show(df) -> None:
    for row in df.toLocalIterator():
        print("\t".join("" if v is None else str(v) for v in row))


def _named(path: str):
    """The function that ``path`` names as MODULE:FUNCTION."""
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="shopsight")
    sub = p.add_subparsers(dest="command", required=True)
    a = sub.add_parser("load")
    a.add_argument("--input", required=True)
    a.add_argument("--warehouse", required=True)
    a.add_argument("--format", default="parquet")
    a.add_argument("--batch", help="name of the batch; default: derived from the sheet files")
    a = sub.add_parser("conform")
    a.add_argument("--warehouse", required=True)
    a.add_argument("--master-root")
    a.add_argument("--format", default="parquet")
    a.add_argument("--expected", type=int, default=20000)
    a = sub.add_parser("validate")
    a.add_argument("--warehouse", required=True)
    a.add_argument("--out")
    a = sub.add_parser("features")
    a.add_argument("--input", required=True)
    a.add_argument("--out", required=True)
    a.add_argument("--as-of")
    a = sub.add_parser("train")
    a.add_argument("--features", required=True)
    a.add_argument("--model", required=True)
    a.add_argument("--max-depth", type=int, default=12)
    a = sub.add_parser("score")
    a.add_argument("--features", required=True)
    a.add_argument("--model", required=True)
    a.add_argument("--warehouse", required=True)
    a.add_argument("--out", required=True)
    a = sub.add_parser("copy")
    a.add_argument("--source", required=True)
    a.add_argument("--target", required=True)
    a = sub.add_parser("export")
    a.add_argument("--warehouse", required=True)
    a.add_argument("--out", required=True)
    a.add_argument("--format", default="parquet")
    a = sub.add_parser("repair")
    a.add_argument("--warehouse", required=True)
    a.add_argument("--master-root", required=True)
    a.add_argument("--format", default="parquet")
    a = sub.add_parser("dashboard")
    a.add_argument("--warehouse", required=True)
    a = sub.add_parser("ask")
    a.add_argument("--warehouse", required=True)
    what = a.add_mutually_exclusive_group(required=True)
    what.add_argument("--sql")
    what.add_argument("--question")
    a.add_argument("--model", type=_named)
    a = sub.add_parser("explain")
    a.add_argument("--warehouse", required=True)
    a.add_argument("--name", required=True)
    a.add_argument("--model", type=_named, required=True)
    args = p.parse_args(argv)
    if args.command == "ask" and args.question and not args.model:
        p.error("--question needs --model")

    spark = build_session(f"shopsight-{args.command}")
    if args.command == "load":
        from shopsight.plans.loading import load_raw_sheets
        _show(load_raw_sheets(spark, args.input, args.warehouse, args.format, args.batch))
    elif args.command == "conform":
        from shopsight.plans.conforming import conform_warehouse
        _show(conform_warehouse(spark, args.warehouse, args.master_root, args.format, args.expected))
    elif args.command == "validate":
        from shopsight.plans.quality import validate_warehouse
        out = validate_warehouse(spark, args.warehouse)
        _show(out["results"])
        _show(out["scorecard"])
        if args.out:
            for name, df in out.items():
                df.write.mode("overwrite").parquet(f"{args.out.rstrip('/')}/{name}")
    elif args.command == "features":
        from shopsight.plans.features import build_customer_features
        as_of = dt.date.fromisoformat(args.as_of) if args.as_of else None
        print(build_customer_features(spark, args.input, args.out, as_of).count(), "feature rows written")
    elif args.command == "train":
        from shopsight.plans.churn import train_churn_model
        from shopsight.plans.features import read_features_csv
        out = train_churn_model(spark, read_features_csv(spark, args.features), args.model, args.max_depth)
        for key in ("summary", "report", "importances"):
            _show(out[key])
    elif args.command == "score":
        from shopsight.plans.churn import score_customers
        from shopsight.plans.features import read_features_csv
        _show(score_customers(spark, args.model, read_features_csv(spark, args.features), args.warehouse,
                              args.out).groupBy("risk_level").count())
    elif args.command == "copy":
        from shopsight.plans.transfer import copy_warehouse
        _show(copy_warehouse(spark, args.source, args.target))
    elif args.command == "export":
        from shopsight.plans.transfer import export_warehouse
        _show(export_warehouse(spark, args.warehouse, args.out, args.format))
    elif args.command == "repair":
        from shopsight.plans.repairing import repair_customer_ids
        _show(repair_customer_ids(spark, args.warehouse, args.master_root, args.format))
    elif args.command == "dashboard":
        from shopsight.plans.dashboard import publish_dashboard
        _show(publish_dashboard(spark, args.warehouse))
    elif args.command == "ask":
        from shopsight.plans.questions import answer, question_prompt
        from shopsight.sources.warehouse import Warehouse
        wh, sql = Warehouse(spark, args.warehouse), args.sql
        if args.question:
            status, sql = args.model()(question_prompt(wh, args.question))
            if status != 200:
                print(f"the model answered with status {status}: {sql}", file=sys.stderr)
                return 1
            print(sql)
        _show(answer(wh, sql))
    elif args.command == "explain":
        from shopsight.plans.briefings import explain_customer
        from shopsight.sources.warehouse import Warehouse
        _show(explain_customer(Warehouse(spark, args.warehouse), args.name, args.model))
    return 0


if __name__ == "__main__":
    sys.exit(main())
