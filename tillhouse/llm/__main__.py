"""``python -m tillhouse.llm QUERY DATA_DIR OUTPUT_DIR`` writes a corpus query result to Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tillhouse.llm import queries
from tillhouse.session import get_session

QUERIES = (
    queries.document_fingerprints,
    queries.near_duplicate_groups,
    queries.token_round_trip,
    queries.toxicity_scores,
    queries.benchmark_contamination,
    queries.training_conversations,
    queries.document_languages,
    queries.repeated_passages,
    queries.document_shards,
    queries.perplexity_scores,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="tillhouse.llm", description="Corpus jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        summary = query.__doc__.splitlines()[0]
        query_parser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=summary
        )
        query_parser.set_defaults(query=query)
        query_parser.add_argument("data_dir", help="folder with the corpus tables")
        query_parser.add_argument("output_dir", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = get_session(f"tillhouse {args.query.__name__}")
    args.query(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
