"""Command line for the dataset jobs (run with ``spark-submit`` or ``python -m tidystage.cli``).

    county-samples ROOT OUT N [--seed S] [--stage-first]   one state per recipient, CV_<i>
    country-panels ROOT OUT N [--key KEY] [--seed S]        one panel per recipient, FRED_<i>
    canopy ROOT OUT [--seed S] [--unit km2|cells] [--parts]  shuffled canopy cells, CSV and workbook
    salaries ROOT OUT                                       cleaned payroll, CSV and workbook

ROOT holds the raw tables as ``<name>.parquet``. The service key is read from ``--key`` or the
``SERIES_API_KEY`` environment variable and is never written anywhere.
"""

from __future__ import annotations

import argparse
import os

from tidystage.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidystage")
    sub = parser.add_subparsers(dest="job", required=True)
    c = sub.add_parser("county-samples")
    c.add_argument("root"), c.add_argument("out"), c.add_argument("n", type=int)
    c.add_argument("--seed", default="42"), c.add_argument("--stage-first", action="store_true")
    c.add_argument("--source", action="append", default=[], help="name=uri of a CSV source to stage")
    p = sub.add_parser("country-panels")
    p.add_argument("root"), p.add_argument("out"), p.add_argument("n", type=int)
    p.add_argument("--seed", default="42"), p.add_argument("--key", default=os.environ.get("SERIES_API_KEY"))
    k = sub.add_parser("canopy")
    k.add_argument("root"), k.add_argument("out"), k.add_argument("--seed", default="42")
    k.add_argument("--unit", choices=["km2", "cells"], default="km2")
    k.add_argument("--parts", action="store_true", help="ordered parts written side by side instead of one canopy.csv")
    s = sub.add_parser("salaries")
    s.add_argument("root"), s.add_argument("out")
    args = parser.parse_args(argv)

    spark = build_session(f"tidystage-{args.job}")
    if args.job == "county-samples":
        from tidystage.plans.county import deal_state_files
        sources = dict(x.split("=", 1) for x in args.source)
        deal_state_files(spark, args.root, args.out, args.n, args.seed, args.stage_first, sources).show()
    elif args.job == "country-panels":
        from tidystage.plans.panel import write_country_panels
        write_country_panels(spark, args.root, args.out, args.n, args.seed, key=args.key).show()
    elif args.job == "canopy":
        from tidystage.plans.canopy import write_canopy
        print(write_canopy(spark, args.root, args.out, args.seed, args.unit, not args.parts))
    else:
        from tidystage.plans.salaries import write_salary_table
        write_salary_table(spark, args.root, args.out)


if __name__ == "__main__":
    main()
