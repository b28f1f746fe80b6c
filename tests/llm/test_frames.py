"""Tests for the helpers shared by the text operators."""

import pyarrow as pa
from pyspark.sql import functions as F

from skyledger.llm.frames import ARROW_BATCH_SETTING, set_default_arrow_batch_size


def test_small_arrow_batches_preserve_all_rows(spark):
    session = spark.newSession()
    set_default_arrow_batch_size(session, 10_000)
    texts = session.range(100, numPartitions=1).select(
        F.repeat(F.lit("x"), 1000).alias("text")
    )
    batch_sizes = texts.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n long",
    )
    total_rows, max_batch_rows = batch_sizes.agg(F.sum("n"), F.max("n")).first()
    assert total_rows == 100 and max_batch_rows <= 11


def test_configured_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_SETTING, "5000000")
    set_default_arrow_batch_size(session)
    assert session.conf.get(ARROW_BATCH_SETTING) == "5000000"
