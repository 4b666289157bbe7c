"""Run a corpus job over a folder of tables, and write its result as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from tideweir.llm import jobs
from tideweir.session import build_session, temporary_steps


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {
        name: job
        for name, job in inspect.getmembers(jobs, inspect.isfunction)
        if job.__module__ == jobs.__name__
    }
    parser = ArgumentParser(prog="python -m tideweir.llm", description=__doc__)
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("data_dir", help="the folder of the corpus tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session()
    with temporary_steps(spark):
        jobs_by_name[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
