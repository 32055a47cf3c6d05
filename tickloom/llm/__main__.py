"""Run a predefined corpus job and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickloom.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {
        name: job
        for name, job in inspect.getmembers(queries, inspect.isfunction)
        if job.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(prog="python -m tickloom.llm", description=__doc__)
    parser.add_argument(
        "name", choices=sorted(jobs), metavar="NAME", help="%(choices)s"
    )
    parser.add_argument(
        "--inputs", required=True, help="folder that holds TABLE.parquet"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tickloom {args.name}").getOrCreate()
    jobs[args.name](spark, args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
