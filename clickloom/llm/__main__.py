"""Run a corpus query on the tables of a data folder, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from clickloom.llm import queries
from clickloom.runtime.session import build_session

QUERIES = (
    queries.quality_scores,
    queries.toxicity_scores,
    queries.language_predictions,
    queries.cross_entropy_scores,
    queries.near_duplicate_classes,
    queries.paragraph_fingerprints,
    queries.benchmark_overlap,
    queries.secret_spans,
    queries.source_mix,
    queries.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="python -m clickloom.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument("data", help="a folder of <table>.parquet")
        subparser.add_argument("output", help="a new folder")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
