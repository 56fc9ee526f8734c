"""Run one corpus operator on a folder of tables, and save or show its result."""

import argparse
from collections.abc import Sequence

from pagetide.llm import queries
from pagetide.session import build_session

OPERATORS = (
    queries.url_verdicts,
    queries.page_texts,
    queries.quality_verdicts,
    queries.duplicate_groups,
    queries.benchmark_overlaps,
    queries.license_labels,
    queries.personal_data_spans,
    queries.secret_spans,
    queries.packed_pieces,
    queries.shard_manifest,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m pagetide.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="OPERATOR")
    for operator in OPERATORS:
        name = operator.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=operator.__doc__, description=operator.__doc__
        )
        subparser.set_defaults(run=operator)
        subparser.add_argument(
            "--data", required=True, help="the folder of Parquet tables"
        )
        subparser.add_argument(
            "--output", help="a new folder for the result; else it is shown"
        )
        subparser.add_argument(
            "--master", help="Spark master URL; leave out under spark-submit"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    result = args.run(build_session(args.master), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
