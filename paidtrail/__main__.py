"""Command line: run one report on a folder of raw tables.

    python -m paidtrail list
    python -m paidtrail run campaign_daily_mart --tables /data/raw --out /data/reports/campaign_daily_mart

``run`` writes the report as Parquet to ``--out`` (or prints up to
``--show`` rows). Written tables of the jobs themselves go under
``spark.paidtrail.tables.dir`` or, if unset, next to ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from paidtrail.plans.catalog import REPORTS
from paidtrail.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="paidtrail")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("report", choices=sorted(REPORTS))
    run.add_argument("--tables", required=True, help="folder with visits, leads, vk_ads, ya_ads")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(REPORTS):
            print(name)
        return
    spark = build_session(f"paidtrail-{args.report}")
    df = REPORTS[args.report](spark, args.tables)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
