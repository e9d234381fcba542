"""Prepare a training corpus from the table ``documents``.

The stages run in order, each on all that the one before it kept:

1. documents whose language cannot be told are dropped;
2. of near copies, one stays;
3. documents that hold a benchmark passage are dropped;
4. sources are mixed to their target weights, repeating documents if needed;
5. the texts are written as token ids.

``run`` stores every stage's result on the session's shared storage before the
next one reads it, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse.llm import decontaminate, jobs, language, mixing, near_copies
from starhouse.session import run_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a language that is more likely than all others together."""
    found = language.language_of("text", jobs.language_model(docs))
    return docs.where(found["score"] > 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies; one
    without a doc_id only where the whole group has none."""
    return near_copies.without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the table ``benchmark``."""
    return decontaminate.without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of the mix, repeated as often as their source's target asks."""
    return mixing.mixed_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str, target: str | None = None) -> DataFrame:
    """Token files of the mix, described from the files: one row per document."""
    return jobs.token_output(spark, docs, target)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result. The
    token files go to the folder ``target``, by default a new one."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        place = {"target": target} if stage is write_token_files else {}
        stage(spark, docs, sf_dir, **place).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
