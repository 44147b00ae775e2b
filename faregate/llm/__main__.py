"""Run one corpus query from the command line: `python -m faregate.llm QUERY DATA_DIR OUTPUT`."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from faregate.llm.queries import QUERIES


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query and write its result as Parquet."""
    parser = ArgumentParser(
        prog="faregate.llm", description="Prepare text for model training."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("data_dir", help="the folder of the corpus tables")
        subparser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"faregate {args.query}").getOrCreate()
    QUERIES[args.query](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
