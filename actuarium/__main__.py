"""Run one job from the command line and store its result.

    spark-submit --py-files actuarium.zip -m actuarium JOB DATA_DIR OUTPUT [--format parquet]

JOB is a function name of :mod:`actuarium.jobs`; DATA_DIR holds the raw tables;
the result replaces any earlier output at OUTPUT.
"""

from __future__ import annotations

import argparse
import inspect

from actuarium import jobs
from actuarium.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
                  and not name.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="actuarium", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    spark = build_session()
    df = getattr(jobs, args.job)(spark, args.data_dir)
    writer = df.write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.output)


if __name__ == "__main__":
    main()
