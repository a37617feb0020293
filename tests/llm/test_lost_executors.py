"""Test that results are unchanged when shuffle output is lost during job execution."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import DataFrame, SparkSession

import corpus_pipeline
from clicktide.llm import queries
from clicktide.llm.chat import (
    messages_to_events,
    digest_conversations,
    format_conversations,
)
from tests.support import to_multiset


def chat_digests(spark: SparkSession, folder: str) -> DataFrame:
    events = messages_to_events(queries.read_table(spark, folder, "conversations"))
    return digest_conversations(format_conversations(events))


# Together, these jobs cover every operator that shuffles.
JOBS = [
    corpus_pipeline.run,
    queries.quality_rules,
    queries.pivot_top_k,
    queries.range_sharding,
    chat_digests,
]


@contextmanager
def losing_shuffles(
    spark: SparkSession, pause_seconds: float = 0.5
) -> Iterator[set[int]]:
    """Repeatedly simulate the loss of Spark's only worker and all of its shuffle output.

    Yields the IDs of the affected Spark jobs. They are allowed to finish before the next injected
    failure, so that none exhausts its retries.
    """
    scala_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = scala_context.env().blockManager().blockManagerId().host()
    affected_job_ids, stop_event = set(), Event()

    def inject_failures() -> None:
        while not stop_event.wait(pause_seconds):
            active_job_ids = set(tracker.getActiveJobsIds())
            if active_job_ids and affected_job_ids.isdisjoint(active_job_ids):
                scala_context.dagScheduler().workerRemoved(
                    "worker", host, "lost on purpose"
                )
                affected_job_ids.update(active_job_ids, tracker.getActiveJobsIds())

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
        future.result()


def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_archive):
    def run_jobs() -> list:
        with ThreadPoolExecutor(len(JOBS)) as pool:
            return list(
                pool.map(
                    lambda job: to_multiset(job(spark.newSession(), sample_archive)),
                    JOBS,
                )
            )

    expected = run_jobs()
    with losing_shuffles(spark) as affected_job_ids:
        actual = run_jobs()
    assert all(expected) and actual == expected
    assert len(affected_job_ids) >= 3
