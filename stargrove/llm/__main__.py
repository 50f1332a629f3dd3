"""Run one corpus query from the command line and store its result."""

import argparse
import inspect
from collections.abc import Sequence

from stargrove.llm import queries
from stargrove.runtime.session import get_session
from stargrove.sources.reports import store_table

_QUERIES = (
    queries.page_texts,
    queries.repeated_lines,
    queries.warc_round_trip,
    queries.shard_manifest,
    queries.benchmark_overlap,
    queries.near_duplicates,
    queries.similar_vectors,
    queries.token_round_trip,
    queries.document_languages,
    queries.secret_spans,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result to ``<output>/result``."""
    parser = argparse.ArgumentParser(prog="stargrove.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="query", required=True)
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).splitlines()[0]
        )
        subparser.add_argument("data_dir", help="the folder of Parquet tables")
        subparser.add_argument("output", help="the folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = get_session(f"stargrove {args.query.__name__}")
    store_table(args.query(spark, args.data_dir), args.output, "result").show()


if __name__ == "__main__":
    main()
