"""The streamed record table holds each record once, also after a restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from staysight.sources.scores import incoming_records
from staysight.streaming.incoming import ingest_until_caught_up


def test_stream_equals_batch_and_survives_restart(spark, sf001):
    out = tempfile.mkdtemp(prefix="stream-")
    table, ckpt = os.path.join(out, "records"), os.path.join(out, "checkpoint")
    first = ingest_until_caught_up(spark, sf001, table, ckpt, file_pattern="incoming_records.parquet")
    again = ingest_until_caught_up(spark, sf001, table, ckpt, file_pattern="incoming_records.parquet")
    batch = incoming_records(spark, sf001)
    assert first.count() == again.count() == batch.count()
    assert again.select("record_id").distinct().count() == again.count()
    assert again.exceptAll(batch.select(*again.columns)).count() == 0
    assert again.filter(F.col("race") == "?").count() == 0
