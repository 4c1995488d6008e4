"""Run one job from the command line and store its result.

    spark-submit -m filmlens.run plans.catalog.roi_by_budget_tier /data/landing /data/out/roi_by_tier
    python -m filmlens.run plans.reception.top_critic_effect /data/landing /data/out/top_critic

The job is named by its module path under ``filmlens`` and function name. The
result is written as Parquet to a new output folder (an existing one is an error).
"""

from __future__ import annotations

import argparse
import importlib

from filmlens.session import build_session


def resolve(name: str):
    module, _, func = name.rpartition(".")
    return getattr(importlib.import_module(f"filmlens.{module}"), func)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module path and function, e.g. plans.catalog.roi_by_budget_tier")
    parser.add_argument("folder", help="folder holding the source tables")
    parser.add_argument("output", help="new folder for the result (Parquet)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    resolve(args.job)(spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
