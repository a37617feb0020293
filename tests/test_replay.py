"""Tests that replays look up keys in stored tables unless they run as many small batches."""

from clicktide.functions.time import BATCH_MS
from clicktide.plans import all_queries
from tests.support import T0, make_payload, record, write_archive


def test_retraining_does_not_load_history_into_state(spark, tmp_path, state_loads):
    arrival_times = [T0 + n * 10_000 * BATCH_MS for n in range(3)]
    feed_rows = [record(n, ms, make_payload(ms)) for n, ms in enumerate(arrival_times)]
    trials_df = all_queries()["fraud_model_refresh"](
        spark, write_archive(tmp_path, click_feed=feed_rows)
    )
    assert sorted(trial.as_of_ms for trial in trials_df.collect()) == arrival_times
    assert not state_loads
