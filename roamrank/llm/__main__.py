"""Run a predefined corpus query on a folder of Parquet tables or web archives."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from roamrank.llm import queries
from roamrank.session import build_session

QUERIES = (
    queries.archived_captures,
    queries.quality_verdicts,
    queries.url_verdicts,
    queries.document_fingerprints,
    queries.near_duplicate_classes,
    queries.repeated_passages,
    queries.language_model_scores,
    queries.document_token_counts,
    queries.source_mix,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roamrank.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        command = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        command.add_argument(
            "data_dir", help="folder of Parquet tables or web archives"
        )
        command.add_argument("output", help="new folder for the result, as Parquet")
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
