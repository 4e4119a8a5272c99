"""Incremental ingest of extract files as they land, with Structured Streaming.

Extract lines arrive as Parquet files (feed_file, line_no, line) in a landing folder.
One streaming query per output applies the batch ingest's parsing rules:

* typed rows are appended to the panel table, partitioned by snapshot date;
* rejected lines are appended to the quarantine.

Both outputs use Spark's file sink, which commits each micro-batch in its own
metadata log, and both queries keep their source offsets in a checkpoint folder.
A job stopped at any point (or an executor lost mid-batch) restarts from its
checkpoint: committed batches are not written again and uncommitted ones are
replayed, so the final tables hold every accepted line exactly once. Readers must
read the output folders with ``spark.read.parquet``, which honours the sink log.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.sources import feed as FD


def feed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FD.FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def start_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True,
                 processing_time: str | None = None) -> list[StreamingQuery]:
    """Start the two streaming queries (typed panel rows and quarantine).

    ``available_now`` processes what has landed and stops; otherwise the queries run on
    a ``processing_time`` trigger until stopped.
    """
    classified = FD.classify_lines(feed_stream(spark, landing_dir, max_files_per_trigger))
    outputs = {
        "panel": (FD.typed_rows(classified), ["fecha_dato"]),
        "quarantine": (FD.rejected_rows(classified), []),
    }
    queries = []
    for name, (df, partition_by) in outputs.items():
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", os.path.join(checkpoint_dir, name)))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        queries.append(writer.start(os.path.join(out_dir, name)))
    return queries


def run_until_caught_up(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Process every landed file (from the checkpointed position) and stop."""
    for q in start_ingest(spark, landing_dir, out_dir, checkpoint_dir, max_files_per_trigger):
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def read_panel(spark: SparkSession, out_dir: str) -> DataFrame:
    return FD.in_file_order(spark.read.parquet(os.path.join(out_dir, "panel")))


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "quarantine")).select(*FD.REJECT_COLUMNS)
