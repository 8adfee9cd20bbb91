"""Long texts reach Python workers in batches of bounded size."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from turnstile.session import small_batches


def test_batches_of_long_texts_are_small(spark):
    def count(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    texts = spark.range(0, 60, 1, 1).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    with small_batches(spark, 1 << 20):
        most = max(r["n"] for r in texts.mapInArrow(count, "n long").collect())
    assert most <= 12
    assert spark.conf.get(name) == before
