"""An exactly-once streaming sink that writes to a versioned output folder."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starcast.sources.outputs import Draft, OutputSnapshot, open_output
from starcast.sources.scratch import releasing_spills

FILES_PER_BATCH = 1000

_BEFORE_FIRST_BATCH = -1

# Unbounded state would exhaust the heap, so use RocksDB with changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    stream_df: DataFrame,
    folder: str,
    apply_batch: Callable[[Draft, DataFrame], object],
    interval: str | None = None,
) -> OutputSnapshot:
    """Commit one output version per micro-batch and return the final snapshot.

    Each version records its batch id, so a batch replayed after a restart isn't applied twice.
    The query stops after processing all available data, unless a trigger ``interval`` such as
    ``"1 minute"`` keeps it polling for new files.
    """
    spark = stream_df.sparkSession
    output = open_output(spark, folder)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal output
        txn = output.revise()
        with releasing_spills():
            apply_batch(txn, batch_df)
        output = txn.report(batch_id=batch_id).commit()

    def commit_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        last_id = output.summary.get("batch_id", _BEFORE_FIRST_BATCH)
        if batch_id == last_id + 1:
            commit_batch(batch_df, batch_id)
        elif batch_id == last_id:
            # Spark commits a batch's state only if its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{folder} is at batch {last_id}, but its stream at {batch_id}"
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(commit_idempotently).trigger(**trigger)
    with _state_store_defaults(spark):
        query = writer.option("checkpointLocation", f"{folder}/_checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not output.version:
        commit_batch(spark.createDataFrame([], stream_df.schema), _BEFORE_FIRST_BATCH)
    return output


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies at startup."""
    missing_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def union_with_existing(txn: Draft, name: str, df: DataFrame) -> DataFrame:
    """Union ``df`` with the matching columns of table ``name``, if that table exists."""
    return df.union(txn.table(name).select(*df.columns)) if name in txn.entries else df
