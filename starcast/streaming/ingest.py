"""Streaming ingestion of rating text files."""

from pyspark.sql import DataFrame, SparkSession

from starcast.plans.ingest import sort_out_lines
from starcast.sources.outputs import resolve_output_folder
from starcast.sources.text import stream_lines
from starcast.streaming import sink


def stream_load_ratings(
    spark: SparkSession,
    inbox_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append valid lines from incoming files to ``ratings`` and invalid ones to ``quarantine``."""
    lines = stream_lines(spark, inbox_dir, sink.FILES_PER_BATCH)
    output = sink.run_stream(
        lines, resolve_output_folder(spark, out_dir), sort_out_lines, interval
    )
    return output.table("ratings")
