"""Token ids of a corpus, written to compressed files and read back.

A token file is a Parquet table whose rows are segments in ascending doc_id
order: the documents' ids and lengths, and their token ids coded by ``rans``.
Spark writes and commits the files, so a lost task leaves nothing half
written, and any number of tasks can decode segments at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.llm import rans
from starhouse.llm.tokens import TEXTS_AT_ONCE, read_vocabulary, words, worker_encoder
from starhouse.llm.workers import limit_batches

SEGMENT_IDS = 1 << 20
_SEGMENT = "shard int, segment int, doc_ids array<long>, lengths array<long>, n_tokens long, payload binary"


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode every whole text and write the ids to ``path``.

    ``vocabulary`` is a byte-level file of the tokenizers library that drops
    white space and case and keeps letters apart from all else.
    ``end_id`` follows each document; a null text is empty and so has only
    that id. A null doc_id sorts first; rows that repeat one are kept, in the
    order of their texts.
    """
    limit_batches(docs.sparkSession)
    content, version = read_vocabulary(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(content, version, words, letters_apart=True)
        doc_ids, parts, held, segment = [], [], 0, 0
        shard = 0
        for batch in batches:
            for low in range(0, batch.num_rows, TEXTS_AT_ONCE):
                shards, ids, texts = (column.to_pylist() for column in batch.slice(low, TEXTS_AT_ONCE).columns)
                shard = shards[0]
                for doc_id, encoded in zip(ids, encoder.encode(texts)):
                    parts.append(np.append(encoded, np.uint32(end_id)))
                    doc_ids.append(doc_id)
                    held += len(parts[-1])
                    if held >= SEGMENT_IDS:
                        yield _segment(shard, segment, doc_ids, parts)
                        doc_ids, parts, held, segment = [], [], 0, segment + 1
        if parts:
            yield _segment(shard, segment, doc_ids, parts)

    ordered = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .select(F.spark_partition_id().alias("shard"), "doc_id", "text")
    )
    ordered.mapInArrow(encode, _SEGMENT).write.mode("errorifexists").parquet(path)


def _segment(shard: int, segment: int, doc_ids: list, parts: list[np.ndarray]) -> pa.RecordBatch:
    ids = np.concatenate(parts)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([shard], pa.int32()),
            pa.array([segment], pa.int32()),
            pa.array([doc_ids], pa.list_(pa.int64())),
            pa.array([[len(part) for part in parts]], pa.list_(pa.int64())),
            pa.array([len(ids)], pa.int64()),
            pa.array([rans.encode(ids)], pa.binary()),
        ],
        ["shard", "segment", "doc_ids", "lengths", "n_tokens", "payload"],
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``ids`` (little-endian unsigned
    32-bit integers), and their place: ``shard``, ``segment`` and ``at``, the
    ids before the document in its segment."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, segment, doc_ids, lengths, payload = (batch.column(i)[row] for i in range(5))
                lengths = lengths.values.to_numpy()
                ends = np.cumsum(lengths)
                data = rans.decode(payload.as_py()).astype("<u4").tobytes()
                n = len(lengths)
                for low in range(0, n, 4096):
                    part = slice(low, low + 4096)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(ends[part]), shard.as_py(), np.int32)),
                            pa.array(np.full(len(ends[part]), segment.as_py(), np.int32)),
                            doc_ids.values[low : low + 4096],
                            pa.array((ends - lengths)[part]),
                            pa.array(
                                [data[4 * (e - k) : 4 * e] for e, k in zip(ends[part].tolist(), lengths[part].tolist())],
                                pa.binary(),
                            ),
                        ],
                        ["shard", "segment", "doc_id", "at", "ids"],
                    )

    segments = spark.read.schema(_SEGMENT).parquet(path)
    return segments.select("shard", "segment", "doc_ids", "lengths", "payload").mapInArrow(
        decode, "shard int, segment int, doc_id long, at long, ids binary"
    )


def segment_starts(spark: SparkSession, path: str) -> DataFrame:
    """``first``, the number of ids in all segments before each segment.

    Whole shards are summed first, so the only window over everything has one
    row per shard.
    """
    sizes = spark.read.schema(_SEGMENT).parquet(path).select("shard", "segment", "n_tokens")
    before = lambda window: F.coalesce(
        F.sum("n_tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    shards = sizes.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens")).select(
        "shard", before(Window.orderBy("shard")).alias("shard_first")
    )
    return (
        sizes.withColumn("inside", before(Window.partitionBy("shard").orderBy("segment")))
        .join(shards, "shard")
        .select("shard", "segment", (F.col("shard_first") + F.col("inside")).alias("first"))
    )
