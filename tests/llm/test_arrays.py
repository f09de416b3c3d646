"""Tests for the size limit on Arrow batches of text passed to Python workers."""

import pyarrow as pa
import pytest

from seedline.llm.arrays import BATCH_BYTES, BATCH_BYTES_CONF_KEY, map_texts

TEXT_BYTES = 100_000


@pytest.mark.parametrize(
    "chosen", [None, 500_000], ids=["by default", "as the user chose"]
)
def test_map_texts_limits_batch_size_without_splitting_texts(spark, chosen):
    spark.conf.unset(BATCH_BYTES_CONF_KEY)
    if chosen:
        spark.conf.set(BATCH_BYTES_CONF_KEY, chosen)

    def measure_sizes(texts):
        return [
            pa.array([len(text) for text in texts.to_pylist()]),
            pa.repeat(texts.nbytes, len(texts)),
        ]

    texts_df = spark.range(100, numPartitions=1).selectExpr(
        f"repeat('x', {TEXT_BYTES}) AS text"
    )
    try:
        sizes = map_texts(
            texts_df, measure_sizes, "own bigint, batch bigint", chunk_bytes=1 << 30
        ).collect()
    finally:
        spark.conf.unset(BATCH_BYTES_CONF_KEY)
    assert [row.own for row in sizes] == [TEXT_BYTES] * 100
    assert max(row.batch for row in sizes) == pytest.approx(
        chosen or BATCH_BYTES, abs=2 * TEXT_BYTES
    )
