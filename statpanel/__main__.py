"""Run one indicator job from the command line.

    python -m statpanel cpi.cpi_bulletin /data/raw --out /data/marts/cpi_bulletin
    python -m statpanel fx.fx_bulletin /data/raw --show 20

The job is ``<plan module>.<function>`` under ``statpanel.plans``; it reads the
raw tables under the given folder.  ``--out`` writes the result as Parquet
(overwriting), ``--show`` prints rows, and with neither the row count is
printed.  Tables the job publishes go under ``spark.statpanel.lake.dir`` or
the session's checkpoint folder.
"""

from __future__ import annotations

import argparse
import importlib


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="statpanel", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="plan module and function, e.g. cpi.cpi_bulletin")
    parser.add_argument("base_dir", help="folder holding the raw <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE",
                        help="extra Spark setting (repeatable)")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"statpanel.plans.{module_name}"), func_name)
    from statpanel.session import build_session

    extra = dict(kv.split("=", 1) for kv in args.conf)
    spark = build_session(args.master, app=f"statpanel {args.job}", extra=extra)
    df = job(spark, args.base_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(df.count())
    spark.stop()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
