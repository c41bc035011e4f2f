"""Run one corpus query: `python -m hitmill.llm QUERY DATA_DIR OUTPUT`."""

import argparse
from collections.abc import Sequence

from hitmill.llm import queries
from hitmill.session import get_or_create_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.license_findings,
        queries.near_duplicate_groups,
        queries.source_mixture,
        queries.url_verdicts,
        queries.balanced_shards,
        queries.quality_scores,
        queries.token_trees,
        queries.similar_vectors,
        queries.benchmark_leaks,
        queries.toxicity_scores,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its full result as Parquet."""
    parser = argparse.ArgumentParser(
        "python -m hitmill.llm",
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of those below"
    )
    parser.add_argument(
        "data_dir", help="folder of the Parquet tables that the query reads"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.query](get_or_create_session(), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
