"""Count snapshot rows per source and day as they stream in.

A streaming aggregation keyed by (source, day) keeps its counts in the
checkpointed state store, so a restarted query resumes where it stopped and
no row is counted twice.  The key space is sources times days, so the
state and each emitted result stay small however many rows arrive; each
micro-batch writes the complete current counts as a new version of the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from catalog_docs.workspace import newest_version, next_version

ARRIVAL_SCHEMA = "source string, p_day string, rows bigint, last_etl_time timestamp_ntz"


def arrival_counts(streams: dict[str, DataFrame]) -> DataFrame:
    """Streaming rows and latest load time per (source, p_day), over all sources."""
    parts = [df.select(F.lit(name).alias("source"), "p_day", "etl_time") for name, df in streams.items()]
    unioned = parts[0]
    for part in parts[1:]:
        unioned = unioned.unionByName(part)
    return unioned.groupBy("source", "p_day").agg(
        F.count(F.lit(1)).alias("rows"), F.max("etl_time").alias("last_etl_time")
    )


def start_arrival_stream(streams: dict[str, DataFrame], sink: str, checkpoint: str,
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the arrival counter; the newest version under ``sink`` holds the complete current counts."""

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(next_version(batch.sparkSession, sink))

    writer = (
        arrival_counts(streams).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_counts)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_arrivals(spark: SparkSession, sink: str) -> DataFrame:
    """The counts last written by the arrival stream."""
    newest = newest_version(spark, sink)
    return spark.read.schema(ARRIVAL_SCHEMA).parquet(newest) if newest else spark.createDataFrame([], ARRIVAL_SCHEMA)
