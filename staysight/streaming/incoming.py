"""Structured Streaming ingestion of arriving records.

Records arrive as Parquet files. The stream reads them with the declared schema, reads
``?`` as null, drops redelivered copies with a keyed deduplication (state keyed by
``record_id``, no watermark, so a late record is never dropped), and appends to a
Parquet record table. The file sink and the checkpoint together make the table
exactly-once: stopping and restarting the query, at any point, neither loses nor repeats
a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staysight.sources.encounters import null_sentinels
from staysight.sources.scores import INCOMING_SCHEMA


def record_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None, file_pattern: str | None = None
) -> DataFrame:
    """Streaming DataFrame of distinct arriving records from the Parquet files in the
    folder ``source``.

    With ``file_pattern``, only files of matching names are read, and all files in folders of
    matching names: Spark writes a table as a folder of part files.
    """
    reader = spark.readStream.schema(INCOMING_SCHEMA)
    if file_pattern:
        source = f"{source}/{{{file_pattern}}}"  # a stream takes a single file only by a pattern
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return null_sentinels(reader.parquet(source)).dropDuplicates(["record_id"])


def start_ingest(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> StreamingQuery:
    """Start appending distinct records from ``source`` to the Parquet table at ``table``."""
    writer = (
        record_stream(spark, source, max_files_per_trigger, file_pattern)
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingest_until_caught_up(
    spark: SparkSession, source: str, table: str, checkpoint: str, file_pattern: str | None = None
) -> DataFrame:
    """Process everything available, stop, and return the record table as written."""
    query = start_ingest(spark, source, table, checkpoint, file_pattern=file_pattern)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(INCOMING_SCHEMA).parquet(table)
