"""The text jobs and the corpus pipeline over whole tables of an extract."""

from __future__ import annotations

import hashlib
import os
import re

import corpus_pipeline
from starhouse.llm import jobs, mixing, near_copies, token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts(spark, folder):
    return {row.doc_id: row.text or "" for row in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_repeated_passages_of_an_extract(spark, odd_dir):
    words = {doc_id: WORD.findall(text) for doc_id, text in sorted(texts(spark, odd_dir).items())}
    windows = lambda found: (tuple(found[i : i + 50]) for i in range(len(found) - 49))
    first: dict = {}
    for doc_id, found in words.items():
        for window in windows(found):
            first.setdefault(window, doc_id)
    expected = {}
    for doc_id, found in words.items():
        gone = {i + k for i, window in enumerate(windows(found)) if first[window] < doc_id for k in range(50)}
        expected[doc_id] = len(found), len(gone), digest(" ".join(w for i, w in enumerate(found) if i not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in jobs.repeated_passages(spark, odd_dir).collect()}
    assert got == expected and any(removed for _, removed, _ in got.values())


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(part) <= 255 for part in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(d := re.sub("[^0-9]", "", s)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(re.sub("[^0-9]", "", s)) <= 15),
}


def test_personal_data_of_an_extract(spark, odd_dir):
    expected = {}
    for doc_id, text in texts(spark, odd_dir).items():
        found = {kind: [m for m in re.finditer(p, text) if holds(m[0])] for kind, (p, holds) in PATTERNS.items()}
        listed = [f"{kind}:{m.start()}:{m.end()}" for kind, matches in found.items() for m in matches]
        expected[doc_id] = *map(len, found.values()), digest(",".join(listed)), set(listed)
    for r in jobs.personal_data_spans(spark, odd_dir).collect():
        *counts, base, listed = expected[r.doc_id]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == counts and r.base_sha256 == base
        assert listed <= set(r.spans.split(","))


def test_archives_of_an_extract(spark, tiny_dir, scratch):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(os.path.join(tiny_dir, "pages.parquet")).collect()}
    first: dict = {}
    for page_id in sorted(pages):
        first.setdefault(pages[page_id], page_id)
    target = os.path.join(scratch, "archives")
    for r in jobs.page_archives(spark, tiny_dir, target).collect():
        original = first[pages.pop(r.page_id)]
        assert (r.record_type, r.refers_to) == (("response", None) if original == r.page_id else ("revisit", original))
    assert not pages and os.listdir(target)


def test_a_second_count_finds_all_texts_in_the_cache(spark, tiny_dir, scratch):
    cache = os.path.join(scratch, "counts")
    counted = sorted(jobs.document_token_counts(spark, tiny_dir, cache).collect())
    stored = spark.read.parquet(cache).count()
    assert sorted(jobs.document_token_counts(spark, tiny_dir, cache).collect()) == counted
    assert spark.read.parquet(cache).count() == stored == len(set(texts(spark, tiny_dir).values()))


def test_stages_keep_columns_of_any_name(spark):
    rows = [(i, f"text number {i} about something", "web", i, i) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row_key int, _row int")
    for stage in (mixing.mixed_documents, near_copies.without_near_copies):
        kept = stage(docs)
        assert kept.columns == docs.columns and {row.row_key for row in kept.collect()} <= set(range(20))


def test_pipeline_of_an_extract(spark, odd_dir, scratch):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["language", "near copies", "benchmark leaks", "mix", "token files"]
    target = os.path.join(scratch, "tokens")
    result = corpus_pipeline.run(spark, odd_dir, target).collect()
    assert {row.doc_id for row in result} <= set(texts(spark, odd_dir)) and len(result) > 100
    written = token_files.read_tokens(spark, target).collect()
    assert sorted(len(row.ids) // 4 for row in written) == sorted(row.n_tokens for row in result)
    starts = sorted((row.start, row.n_tokens) for row in result)
    assert all(at + n == following for (at, n), (following, _) in zip(starts, starts[1:]))
