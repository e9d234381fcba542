"""The text operators applied to the tables of an extract.

Each job takes ``(spark, source_dir)``, reads whole tables and returns one row
per document, page or match. Vocabulary files are looked up in the folder that
``$TOKENIZER_DIR`` names. Jobs that write archives, token files or a cache take
the folder for them; by default it is a new one on the session's shared storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm import (
    alignment, clusters, decontaminate, language, mixing, near_copies, personal, quality, repeats, shards,
    token_counts, token_files, warc,
)
from starhouse.llm.tokens import vocabulary_path
from starhouse.session import run_folder

LONG_DOCUMENT_TOKENS = 1024
END_OF_DOCUMENT = 2


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def held_out() -> Column:
    """True for the quarter of documents that no model may learn from; null,
    and so never learned from either, for a document without a doc_id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from each document."""
    return mixing.mix(_table(spark, source_dir, "documents"))


def token_output(spark: SparkSession, docs: DataFrame, target: str | None = None) -> DataFrame:
    """Write the token ids of ``docs`` and describe them as read back: where
    each document starts, its number of ids and their checksum."""
    path = target or run_folder(spark, "tokens")
    token_files.write_tokens(docs, path, vocabulary_path("word_bpe_49k.json"), END_OF_DOCUMENT)
    written = token_files.read_tokens(spark, path).select(
        "shard", "segment", "doc_id", "at",
        F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"),
    )
    return written.join(token_files.segment_starts(spark, path), ["shard", "segment"]).select(
        "doc_id", (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )


def corpus_tokens(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Token files of all documents, described from the files."""
    return token_output(spark, _table(spark, source_dir, "documents"), target)


def language_model(docs: DataFrame) -> language.Model:
    """A language model of the documents that are not held out."""
    return language.train(docs.where(~held_out()), vocabulary_path("piece_bpe_32k.model"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = _table(spark, source_dir, "documents")
    found = docs.select(
        "doc_id", held_out().alias("held_out"), language.language_of("text", language_model(docs)).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark."""
    return decontaminate.contaminated(
        _table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark")
    )


def document_token_counts(spark: SparkSession, source_dir: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of
    1,024. A later run with the same ``cache`` encodes new texts only."""
    counts = token_counts.count_tokens(
        _table(spark, source_dir, "documents"), cache or run_folder(spark, "token-counts"),
        vocabulary_path("byte_bpe_50k.json"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > LONG_DOCUMENT_TOKENS)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document after removing passages of 50 words that an earlier one has."""
    kept = repeats.remove_repeats(_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def page_archives(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write all pages to WARC archives and list the captures read from them."""
    path = target or run_folder(spark, "archives")
    warc.write_archives(_table(spark, source_dir, "pages"), path, "2024-01-01T00:00:00Z")
    stored = warc.read_records(spark, path)
    revisit = F.col("record_type") == "revisit"
    described = stored.select(
        "record_id", "record_type", "concurrent_to", "refers_to", "payload_length",
        F.when(revisit, F.regexp_replace(F.col("headers")["warc-payload-digest"], "^sha1:", ""))
        .otherwise(warc.payload_digest(F.col("payload"))).alias("digest"),
        F.when(F.col("record_type") == "metadata", F.col("payload").cast("string")).alias("fields"),
    )
    return warc.captures(described).select(
        F.regexp_extract("metadata.fields", r"pageId: (-?\d+)", 1).cast("long").alias("page_id"),
        F.col("response.payload_length").alias("payload_bytes"),
        F.col("response.digest").alias("payload_digest"),
        "response.record_type",
        F.nullif(F.regexp_extract("response.refers_to", r"capture:(-?\d+):", 1), F.lit("")).cast("long").alias("refers_to"),
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.judge(_table(spark, source_dir, "documents"))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spans of personal data in every document.

    The counts and ``base_sha256`` cover the kinds found by fixed patterns;
    ``spans`` also lists what the trained model adds.
    """
    spans = _table(spark, source_dir, "documents").select(
        "doc_id", personal.personal_data("text", personal.train()).alias("found")
    )
    listed = lambda found: F.array_join(
        F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    base = F.filter("found", lambda s: s["kind"].isin(*personal.PATTERN_KINDS))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return spans.select(
        "doc_id", *map(count, personal.PATTERN_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
    )


def near_copy_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    groups = near_copies.near_copy_groups(_table(spark, source_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every usable embedding with its cluster of eight."""
    return clusters.described(clusters.cluster_vectors(_table(spark, source_dir, "embeddings")))


def tokenizer_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary line up in every document."""
    found = alignment.align_tokenizers(
        _table(spark, source_dir, "documents"), vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")
    )
    return found.documents


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, with equal texts kept together."""
    text = F.coalesce("text", F.lit(""))
    placed = shards.balanced_shards(
        _table(spark, source_dir, "documents"), text,
        keep=["doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")],
    )
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
