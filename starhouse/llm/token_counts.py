"""Token counts through a cache keyed by content.

The cache is a Parquet table of text digest, vocabulary digest and count. A
run joins its texts to the cache by both digests, encodes each distinct text
that is missing once, and appends the new counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.tokens import TEXTS_AT_ONCE, blank_led_words, read_vocabulary, worker_encoder
from starhouse.llm.workers import limit_batches
from starhouse.session import checkpointed

_CACHE = "text_digest binary, vocabulary string, n_tokens long"


def _cached(spark: SparkSession, path: str, version: str) -> DataFrame:
    """Counts of one vocabulary version, one row per text even if two runs
    appended the same text."""
    return (
        spark.read.schema(_CACHE).parquet(path)
        .where(F.col("vocabulary") == version)
        .groupBy("text_digest")
        .agg(F.max("n_tokens").alias("n_tokens"))
    )


def count_tokens(docs: DataFrame, cache: str, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document.

    ``vocabulary`` is a byte-level file of the tokenizers library; no special
    tokens are added. A null text counts as empty: 0 bytes, 0 tokens. Rows
    that repeat a doc_id each give a row; other columns are ignored. ``cache``
    is a folder on shared storage; it is made if missing and only ever grows.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    content, version = read_vocabulary(vocabulary)
    spark.createDataFrame([], _CACHE).write.mode("append").parquet(cache)
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(text, 256)).alias("text_digest")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(content, version, blank_led_words)
        for batch in batches:
            for low in range(0, batch.num_rows, TEXTS_AT_ONCE):
                digests, texts = batch.slice(low, TEXTS_AT_ONCE).columns
                counts = pa.array(encoder.count(texts.to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([digests, counts], ["text_digest", "n_tokens"])

    missing = (
        docs.select(digest, text.alias("text"))
        .join(_cached(spark, cache, version), "text_digest", "left_anti")
        .dropDuplicates(["text_digest"])
        .select("text_digest", "text")
        .mapInArrow(encode, "text_digest binary, n_tokens long")
    )
    missing.select("text_digest", F.lit(version).alias("vocabulary"), "n_tokens").write.mode(
        "append"
    ).parquet(cache)
    sizes = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), digest)
    # Stored first, so that Spark can split the copies of a very common text over tasks.
    counts = checkpointed(
        _cached(spark, cache, version).join(sizes.select("text_digest").distinct(), "text_digest", "left_semi")
    )
    return sizes.join(counts, "text_digest").select("doc_id", "n_bytes", "n_tokens")
