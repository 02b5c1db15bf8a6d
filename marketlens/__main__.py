"""Run one job from the command line.

    spark-submit --py-files marketlens.zip marketlens/__main__.py JOB DATA_DIR [--show N]
    python -m marketlens JOB DATA_DIR [--master local[*]] [--output DIR]

Jobs that publish a table write it under the output folder; every job's
result is then written (``--save PATH``) or shown (``--show N``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marketlens.plans import jobs
from marketlens.session import OUTPUT_DIR_KEY, build_session


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_")
                  and list(inspect.signature(f).parameters) == ["spark", "data_dir"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder with one Parquet file per raw table")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--output", default=None, help="folder for published tables")
    parser.add_argument("--save", default=None, help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not saving")
    args = parser.parse_args(argv)
    conf = {OUTPUT_DIR_KEY: args.output} if args.output else {}
    spark = build_session(f"marketlens-{args.job}", args.master, conf)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
