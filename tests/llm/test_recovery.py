"""Every query gives the same rows when shuffle files are lost while it runs, as they are with a lost executor."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from fareline.llm import queries
from tests.comparing import collect_sorted

# Spark gives up on a stage after four failed attempts in a row.
NUM_SHUFFLE_LOSSES = 3
SHUFFLING_QUERIES = (
    queries.near_duplicate_components,
    queries.repeated_passage_removal,
    queries.repeated_substring_removal,
    queries.quality_scores,
    queries.language_model_scores,
    queries.packed_pieces,
    queries.exact_top_matches,
    queries.approximate_neighbours,
)


def run_with_shuffle_loss(spark, work, at_jobs):
    """The result of ``work`` and its number of jobs. Spark forgets all shuffle output as each given job starts."""
    context = spark.sparkContext._jsc.sc()
    scheduler = context.dagScheduler()
    outputs = context.env().mapOutputTracker()
    earlier_jobs = scheduler.numTotalJobs()
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(work)
        for job in at_jobs:
            while scheduler.numTotalJobs() - earlier_jobs < job and not running.done():
                time.sleep(0.002)
            outputs.removeOutputsOnExecutor(context.env().executorId())
    return running.result(), scheduler.numTotalJobs() - earlier_jobs


@pytest.mark.parametrize("query", SHUFFLING_QUERIES, ids=lambda query: query.__name__)
def test_lost_shuffle_files_change_no_result(spark, sample_dir, query):
    def work():
        return collect_sorted(query(spark, sample_dir))

    undisturbed, jobs = run_with_shuffle_loss(spark, work, [])
    recovered, _ = run_with_shuffle_loss(
        spark,
        work,
        [
            jobs * loss // NUM_SHUFFLE_LOSSES
            for loss in range(1, NUM_SHUFFLE_LOSSES + 1)
        ],
    )
    for found, expected in zip(recovered, undisturbed, strict=True):
        assert found == tuple(
            pytest.approx(value) if isinstance(value, float) else value
            for value in expected
        )
