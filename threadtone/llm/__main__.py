"""``python -m threadtone.llm``: run a corpus query and write the result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from threadtone.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query. Cluster settings come from the standard Spark configuration."""
    parser = ArgumentParser(
        "python -m threadtone.llm", description="Audit a training corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "corpus", help="folder with one <table>.parquet per input table"
            )
            subparser.add_argument(
                "output", help="new folder for the result, as Parquet"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    args.query(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
