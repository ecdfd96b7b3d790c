"""Run a corpus job: ``python -m flowsift.llm JOB --data DIR [--output DIR] [--set KEY=VALUE]``."""

import sys
from collections.abc import Sequence

from flowsift.cli import run_command
from flowsift.llm import queries

JOBS = (
    queries.token_counts,
    queries.formatted_turns,
    queries.document_shards,
    queries.benchmark_contamination,
    queries.embedding_duplicates,
    queries.simhash_duplicates,
    queries.language_model_scores,
    queries.quality_scores,
    queries.packed_pieces,
    queries.training_sequences,
    queries.deduplicated_lines,
)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one of :data:`JOBS` and return the exit code."""
    jobs_by_name = {job.__name__: job for job in JOBS}
    return run_command(
        jobs_by_name,
        "flowsift.llm",
        "Spark jobs that prepare text for language models.",
        arguments,
    )


if __name__ == "__main__":
    sys.exit(main())
