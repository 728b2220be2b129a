"""Run one corpus job on stored tables."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from marketweave.llm import jobs
from marketweave.session import session_builder
from marketweave.storage.parquet import write_parquet
from marketweave.storage.scratch import scratch_scope

JOBS = {
    job.__name__: job
    for job in (
        jobs.archived_pages,
        jobs.document_languages,
        jobs.quality_verdicts,
        jobs.quality_scores,
        jobs.duplicate_groups,
        jobs.personal_data_report,
        jobs.license_report,
        jobs.piece_encodings,
        jobs.packed_pieces,
        jobs.similar_embeddings,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job in the given Spark session, or in one built with the recommended settings."""
    parser = argparse.ArgumentParser(
        prog="python -m marketweave.llm",
        description=__doc__,
        epilog="\n".join(f"{name:22}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the names below"
    )
    parser.add_argument(
        "--data", required=True, help="folder of the <table>.parquet inputs"
    )
    parser.add_argument(
        "--save", help="new folder for the result as Parquet, instead of a preview"
    )
    args = parser.parse_args(argv)
    with scratch_scope():
        result = JOBS[args.job](spark or session_builder().getOrCreate(), args.data)
        if args.save:
            print(f"{write_parquet(result, args.save)} rows written to {args.save}")
        else:
            result.show(truncate=60)


if __name__ == "__main__":
    main()
