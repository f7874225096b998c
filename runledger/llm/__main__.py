"""Apply one corpus operator, with production settings, to a data folder and store its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from runledger.llm import queries
from runledger.llm.steps import store
from runledger.scratch import scratch_scope
from runledger.session import build_session

COMMANDS = {
    "decontamination": queries.benchmark_contamination,
    "quality": queries.document_quality,
    "languages": queries.document_languages,
    "chats": queries.formatted_chats,
    "near-duplicates": queries.near_duplicate_groups,
    "tokens": queries.packed_tokens,
    "repeated-text": queries.repeated_text,
    "warc": queries.archived_pages,
    "curriculum": queries.source_curriculum,
    "urls": queries.url_verdicts,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m runledger.llm", description=__doc__)
    parser.add_argument("command", choices=COMMANDS)
    parser.add_argument(
        "--data", required=True, help="folder of tables, such as documents.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"runledger-{args.command}")
    with scratch_scope(spark):
        result = store(COMMANDS[args.command](spark, args.data), args.output)
    print(f"{result.count()} rows in {args.output}")


if __name__ == "__main__":
    main()
