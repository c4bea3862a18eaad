"""Run one job from the command line and save its result as Parquet.

    python -m larkspur ratings.top_rated /data/tables /data/out/top --master "local[8]"
    spark-submit --py-files larkspur.zip larkspur/__main__.py weblog.page_view_stats /data/tables /data/out/pv

The job is named ``<module>.<function>`` of ``larkspur.plans``; it must take
``(spark, folder)``. The output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib

from larkspur.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m larkspur", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> in larkspur.plans, for example weblog.page_view_stats")
    parser.add_argument("folder", help="folder holding the input tables as <table>.parquet")
    parser.add_argument("out", help="new folder for the result (Parquet)")
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"larkspur.plans.{module_name}"), function_name)
    spark = build_session(master=args.master)
    job(spark, args.folder).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
