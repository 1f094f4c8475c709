"""Streams must give the batch answer across many batches, stops and restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starcast.cli import show
from starcast.sources.outputs import Draft, begin_transaction, open_output, read_output
from starcast.streaming import feed, feed_sql, ingest, sink
from tests.support import (
    assert_same_rows,
    run_sql,
    collect_sorted,
    write_lines,
    write_rows,
)


@pytest.fixture(autouse=True)
def small_batches(monkeypatch):
    monkeypatch.setattr(sink, "FILES_PER_BATCH", 1)
    monkeypatch.setattr("starcast.sources.outputs.MAX_PARTS", 2)


def run_until_stopped(run, monkeypatch, batch_id, after_commit):
    """Stop a stream just before or just after it publishes a batch; Spark will replay that one."""
    commit = Draft.commit

    def interrupted(draft):
        if draft.summary.get("batch_id") != batch_id:
            return commit(draft)
        if after_commit:
            commit(draft)
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch:
        patch.setattr(Draft, "commit", interrupted)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run()


@pytest.mark.parametrize(
    "job",
    [
        feed.stream_score_ratings,
        feed.stream_weekly_rmse,
        feed.stream_movie_effects,
        feed.stream_latest_ratings,
        feed.stream_user_tenure,
    ],
)
def test_a_feed_stream_survives_stops_and_redeliveries(
    job, spark, odd_dir, tmp_path, monkeypatch
):
    data_dir = tmp_path / "data"
    out_dir = str(tmp_path / "out")
    shutil.copytree(odd_dir, data_dir, ignore=shutil.ignore_patterns("rating_feed.*"))
    inbox = data_dir / "rating_feed.parquet"
    inbox.mkdir()
    events = pq.read_table(f"{odd_dir}/rating_feed.parquet")

    def run():
        return job(spark, str(data_dir), out_dir)

    pq.write_table(events[:60], inbox / "0.parquet")
    pq.write_table(events[50:120], inbox / "1.parquet")
    run_until_stopped(run, monkeypatch, batch_id=0, after_commit=False)
    run_until_stopped(run, monkeypatch, batch_id=1, after_commit=True)
    pq.write_table(events[30:], inbox / "2.parquet")
    pq.write_table(events[:100], inbox / "3.parquet")

    assert_same_rows(run(), run_sql(getattr(feed_sql, job.__name__.upper()), odd_dir))
    assert read_output(spark, out_dir).version == 4


def test_a_running_stream_publishes_new_events_and_keeps_its_state_on_disk(
    spark, tmp_path
):
    out_dir = str(tmp_path / "out")

    def deliver_and_wait(number, events):
        write_rows(tmp_path / "upload", "rating_feed", events)
        (tmp_path / "upload").rename(
            tmp_path / "rating_feed.parquet" / f"{number}.parquet"
        )
        deadline = time.monotonic() + 120
        while open_output(spark, out_dir).version < number:
            assert time.monotonic() < deadline and not running.done()
            time.sleep(0.2)
        return collect_sorted(show(spark, out_dir, "user_activity"))

    (tmp_path / "rating_feed.parquet").mkdir()
    first = (1, 9, 1, 3.0, 100)
    second = (2, 9, 2, 3.0, 0)
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            feed.stream_user_tenure, spark, str(tmp_path), out_dir, "1 second"
        )
        try:
            assert deliver_and_wait(1, [first]) == [(9, 1, 100, 100, 0.0)]
            assert deliver_and_wait(2, [first, second]) == [(9, 2, 0, 100, 10.0)]
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert running.result().count() == 1
    assert any((tmp_path / "out" / "_checkpoint").rglob("*.changelog"))


def test_a_stream_that_lost_its_checkpoint_does_not_load_everything_again(
    spark, tmp_path
):
    inbox = tmp_path / "inbox"
    out_dir = str(tmp_path / "out")
    inbox.mkdir()
    write_lines(inbox / "a.txt", ["1::1::3::10"])
    begin_transaction(spark, out_dir).report(batch_id=7).commit()
    with pytest.raises(StreamingQueryException, match="is at batch 7"):
        ingest.stream_load_ratings(spark, str(inbox), out_dir)


def test_arriving_files_are_loaded_once_and_repeated_lines_stay(
    spark, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    out_dir = str(tmp_path / "out")
    inbox.mkdir()

    def run():
        return ingest.stream_load_ratings(spark, str(inbox), out_dir)

    assert run().isEmpty()
    # The lines are made up, and two of them are broken on purpose.
    write_lines(inbox / "a.txt", ["1::1::3::10", "1::1::3::10", "broken"])
    run_until_stopped(run, monkeypatch, batch_id=0, after_commit=True)
    write_lines(inbox / "b.txt", ["1::1::3::10", "2::1::6::10", "2::2::1::5"])
    run_until_stopped(run, monkeypatch, batch_id=1, after_commit=False)

    assert collect_sorted(run()) == [(1, 1, 3.0, 10)] * 3 + [(2, 2, 1.0, 5)]
    output = read_output(spark, out_dir)
    quarantined = [("2::1::6::10", "rating_range"), ("broken", "field_count")]
    assert collect_sorted(output.table("quarantine")) == quarantined
    assert output.summary["n_lines"] == 6
