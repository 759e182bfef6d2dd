"""Run one corpus job: ``python -m footfall.llm <job> --inputs <folder> [--output <folder>]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from footfall.llm import queries
from footfall.session import build_session

JOBS = (
    queries.document_shards,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.toxicity_scores,
    queries.source_mix,
    queries.token_counts,
    queries.fingerprint_groups,
    queries.quality_scores,
    queries.personal_data_spans,
    queries.piece_encodings,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="footfall.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument(
            "--inputs",
            required=True,
            help="the folder of documents.parquet and labels.parquet",
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the result; without it, the first rows are shown",
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)

    accepts_output = "output" in inspect.signature(options.job).parameters
    spark = build_session(f"footfall {options.job.__name__}")
    result_df = options.job(
        spark, options.inputs, **({"output": options.output} if accepts_output else {})
    )
    if options.output is None:
        result_df.show()
    else:
        result_df.write.parquet(f"{options.output}/{options.job.__name__}")


if __name__ == "__main__":
    main()
