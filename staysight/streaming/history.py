"""The stored history of each patient, kept up to date as stays arrive.

The stream forgets no ``encounter_id``, so a stay counts once however late it is repeated.
What it keeps of a patient is a few sums and the latest stay, which don't depend on the order
of arrival. Every batch stores the new state of the patients it touched under its own number,
and a repeated batch replaces what it stored; readers take each patient's newest state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.sources.encounters import COUNT_COLUMNS, ENCOUNTER_SCHEMA, is_eligible, null_sentinels, readmit30, readmit_any

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def summarize_patients(stays: DataFrame) -> DataFrame:
    """Per patient with eligible stays: counts, the last stay's outcome, and means of the counts."""
    last = F.max(F.struct("encounter_id", "readmitted"))
    return stays.where(is_eligible()).groupBy("patient_nbr").agg(
        F.count("*").alias("stays"),
        F.sum(readmit30().cast("long")).alias("readmit30_count"),
        F.sum(readmit_any().cast("long")).alias("readmit_any_count"),
        last["encounter_id"].alias("last_encounter_id"),
        last["readmitted"].alias("last_readmitted"),
        *[F.avg(c).alias(f"avg_{c}") for c in COUNT_COLUMNS],
    )


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """The newest stored state of every patient."""
    stored = spark.read.parquet(f"{folder}/states")
    columns = [c for c in stored.columns if c != "batch"]
    newest = stored.groupBy("patient_nbr").agg(F.max_by(F.struct(*columns), "batch").alias("state"))
    return newest.select("state.*")


def update_history(spark: SparkSession, source: str, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Add all stays that have arrived at ``source`` since the last call to the history in ``folder``.

    ``source`` is a path pattern of Parquet files in the export's schema. Returns the history.
    """
    reader = spark.readStream.schema(ENCOUNTER_SCHEMA)
    reader = reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader
    stays = null_sentinels(reader.parquet(source)).dropDuplicates(["encounter_id"])

    def store(states: DataFrame, batch: int) -> None:
        states.write.mode("overwrite").parquet(f"{folder}/states/batch={batch}")

    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)  # ids outgrow the memory of executors
    try:
        writer = summarize_patients(stays).writeStream.outputMode("update").foreachBatch(store)
        query = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
    finally:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", before)
    query.awaitTermination()
    return read_history(spark, folder)
