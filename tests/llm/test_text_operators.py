"""The text operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from starhouse.llm import (
    decontaminate, groups, language, mixing, near_copies, personal, quality, rans, repeats,
    token_counts, token_files, tokens, warc,
)
from starhouse.session import run_folder

# Made-up texts with the oddities that real corpora have.
ODD_TEXTS = [
    None, "", " \n\t ", "x", "Is this  it?\n\nYes, it's.  ", "a\x0bb\x0cc\rd", "\xa0no-break   lines\x85",
    "<|endoftext|> and <|ENDOFTEXT|>. ok", "É é ΣΑΣ. İ ß, fin.", "a b c d e f " * 40, "a b c d e f " * 40,
    "word " * 3000, "y" * 5000, "1,234.5 (ok)... \"so.\" he said", "Line\nLine\n\nLine\nother",
]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Ids out of order, with a column whose name clashes with results."""
    rows = [(100 - i, text, "kept") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")


def by_id(df, *columns):
    return {row["doc_id"]: tuple(row[c] for c in columns) for row in df.collect()}


def random_docs(spark, seed, count=200):
    """Short texts over few words, so that long runs repeat."""
    draw, texts = random.Random(seed), [""]
    for _ in range(count):
        text = [draw.choice("abc") for _ in range(draw.randint(0, 25))]
        other = draw.choice(texts).split()
        texts.append(" ".join(text[:9] + other[draw.randint(0, 9) :] + text[9:]))
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_quality_measures(spark, odd_docs):
    def expected(text):
        found, text = words(text), text or ""
        lines = [line for line in text.split("\n") if words(line)]
        runs = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
        often = {run for run, n in Counter(runs).items() if n > 1}
        inside = {i + k for i, run in enumerate(runs) if run in often for k in range(3)}
        return (
            len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(inside),
        )

    got = by_id(quality.judge(odd_docs), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert got == {100 - i: expected(text) for i, text in enumerate(ODD_TEXTS)}
    kept = by_id(quality.judge(odd_docs), "base_failed", "kept")
    assert all(failed is not None and not (failed and good) for failed, good in kept.values())
    assert quality.judge(odd_docs.limit(0)).count() == 0


def test_mix_hits_its_targets(spark):
    draw = random.Random(4)
    rows = [
        (i, draw.choice(["a", "b", "b", "b", "c", None]), draw.choice([None, "w " * draw.randint(0, 30)]), 1)
        for i in range(400)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    taken = mixing.mix(docs, key_ranges=8).collect()
    sizes = Counter()
    for _, source, text, _ in rows:
        sizes[source] += len(words(text))
    # Share out again and again until no target is above its cap.
    weight = dict(zip(["a", "b", "c", None], [3, 1, 2, 3]))
    target, open_sources, left = {}, set(weight), 1.5 * sum(sizes.values())
    while open_sources:
        share = {s: left * weight[s] / sum(weight[x] for x in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] >= 2 * sizes[s]}
        if not full:
            target |= share
            break
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_sources -= full
    source = {row[0]: row[1] for row in rows}
    sums = Counter()
    for row in taken:
        assert row.target == pytest.approx(target[source[row.doc_id]])
        assert 0 <= row.taken <= 2 * row.size
        sums[source[row.doc_id]] += row.taken
    assert all(abs(sums[s] - target[s]) <= 1 for s in weight)
    assert sorted(taken) == sorted(mixing.mix(docs.repartition(5), key_ranges=8).collect())
    assert set(mixing.mixed_documents(docs).columns) == set(docs.columns)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_rows_without_or_with_repeated_ids_are_mixed_by_themselves(spark):
    rows = [(None if i % 3 else i % 9, "a", f"w{i} " * (1 + i % 7)) for i in range(90)] + [(None, "a", "same text")] * 4
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    total = sum(len(words(text)) for *_, text in rows)
    assert Counter(map(tuple, mixing.mixed_documents(docs, total_share=2.0).collect())) == Counter(rows * 2)
    part = mixing.mixed_documents(docs, total_share=0.5).collect()
    assert 0 <= sum(len(words(row.text)) for row in part) - total / 2 < 7


def test_rans_round_trip_and_damage():
    draw = np.random.default_rng(1)
    for n in (0, 1, 63, 65, 1000, 200_000):
        ids = np.minimum(draw.zipf(1.3, n), 49_000).astype(np.uint32)
        assert np.array_equal(rans.decode(rans.encode(ids)), ids)
    data = rans.encode(ids)
    size = -(-n // (4 * rans.LANES)) * rans.LANES
    assert np.array_equal(rans.decode(data, 1, 3), ids[size : 3 * size])
    with pytest.raises(ValueError):
        rans.decode(data[:-9000] + bytes(9000))


def test_token_files_round_trip(spark, odd_docs):
    path, vocabulary = run_folder(spark, "test"), tokens.vocabulary_path("word_bpe_49k.json")
    token_files.write_tokens(odd_docs, path, vocabulary, 2)
    starts = token_files.segment_starts(spark, path)
    read = token_files.read_tokens(spark, path).join(starts, ["shard", "segment"]).collect()
    library, start = Tokenizer.from_file(vocabulary), 0
    for row in sorted(read, key=lambda row: row.doc_id):
        ids = library.encode(ODD_TEXTS[100 - row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (row["first"] + row["at"], bytes(row.ids)) == (start, np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert len(read) == len(ODD_TEXTS)


def test_token_counts_use_the_cache(spark, odd_docs):
    cache, vocabulary = run_folder(spark, "test"), tokens.vocabulary_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(vocabulary)
    expected = {
        100 - i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
        for i, t in enumerate(ODD_TEXTS)
    }
    for _ in range(2):
        assert by_id(token_counts.count_tokens(odd_docs, cache, vocabulary), "n_bytes", "n_tokens") == expected
        assert spark.read.parquet(cache).count() == len({t or "" for t in ODD_TEXTS})


def test_pieces_beyond_the_limit_are_dropped(monkeypatch):
    content, _ = tokens.read_vocabulary(tokens.vocabulary_path("word_bpe_49k.json"))
    monkeypatch.setattr(tokens, "MAX_PIECES", 3)
    encoder, library = tokens.Encoder(content, tokens.words, letters_apart=True), Tokenizer.from_str(content)
    texts = ["one two three four", "five six one", "seven one five", "eight", "one eight two...", "É été*** ß Σας ǆ ﬁ naïve e\u0301 İ ªº it's l'été", ""]
    for text in [*texts, *texts]:
        for found in encoder.encode([text, "one"]):
            assert found.tolist() == library.encode(text, add_special_tokens=False).ids
            text = "one"
    assert len(encoder.numbers) <= 20 and "one" in {str(piece, "utf-8") for piece in encoder.numbers}


def test_language_of_held_out_documents(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    vocabulary = tokens.vocabulary_path("piece_bpe_32k.model")
    model = language.train(docs.where("doc_id % 4 <> 2"), vocabulary, docs_per_language=40)
    found = docs.where("doc_id % 4 = 2").select("lang", language.language_of("text", model).alias("found")).collect()
    assert sum(row.lang == row.found.lang for row in found) >= 0.97 * len(found)
    odd = spark.createDataFrame([(None,), ("",), ("12 34 !",), ("\u00bd \u00b2 \u2460",)], "text string")
    assert {tuple(row[0]) for row in odd.select(language.language_of("text", model)).collect()} == {("und", 0.0)}
    unlabelled = language.train(docs.limit(0), vocabulary)
    assert docs.limit(2).select(language.language_of("text", unlabelled)["lang"]).distinct().collect()[0][0] == "und"


@pytest.mark.parametrize("letters", ["then", "é漢then", "thequickbrownfoxé漢" * 5, "z" * 3000])
def test_word_probability_sums_over_all_cuts(letters):
    path = tokens.vocabulary_path("piece_bpe_32k.model")
    vocabulary, file = language.read_pieces(path), sentencepiece.SentencePieceProcessor(model_file=path)
    listed = [i for i in range(file.get_piece_size()) if not (file.is_control(i) or file.is_unknown(i) or file.is_byte(i))]
    number = {file.id_to_piece(i): row for row, i in enumerate(listed)}
    table = np.random.default_rng(0).random((vocabulary.size + 1, 2))
    word, longest = language.START + letters, max(map(len, number))
    before, logs = [np.ones(2)], np.zeros(2)
    for end in range(1, len(word) + 1):
        total = np.zeros(2)
        for start in range(max(0, end - longest), end):
            piece = number.get(word[start:end], vocabulary.size if end - start == 1 else None)
            if piece is not None:
                total += before[start - end] * table[piece]
        before, logs = [state / total for state in [*before[-longest:], total]], logs + np.log(total)
    scorer = language._Scorer(language.Model(["a", "b"], vocabulary, table))
    assert scorer._rows([letters.encode()])[0, :2] == pytest.approx(logs)


def test_benchmark_passages_are_found(spark):
    item = "seven wise owls watch from an old oak tree near the quiet river bank while a brown fox sleeps below them".split()
    docs = spark.createDataFrame(
        [(1, "Intro. " + " ".join(item).upper() + "!"), (2, " ".join(item[:-1] + ["us"])), (3, " ".join(item[:9])),
         (4, None), (5, ""), (6, "other words " * 50), (1, "a second row with the same id")],
        "doc_id long, text string",
    )
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short"), (7, " ".join(item))], "item_id long, text string")
    found = {(row.doc_id, row.item_id): row for row in decontaminate.contaminated(docs, benchmark).collect()}
    assert set(found) == {(1, 7), (2, 7)}
    assert found[1, 7].start == 1 and found[1, 7].similarity == 1 and found[1, 7].distance == 0
    shared, every = len(item) - 5, len(item) - 3
    assert found[2, 7].similarity == pytest.approx(shared / every)
    assert decontaminate.without_contaminated(docs, benchmark).count() == 5
    assert decontaminate.contaminated(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("shard_bytes,group_hashes", [(8 << 20, 4_000_000), (300, 150)])
@pytest.mark.parametrize("window", [1, 6, 9])
def test_repeated_passages(spark, monkeypatch, shard_bytes, group_hashes, window):
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(repeats, "GROUP_HASHES", group_hashes)
    docs = random_docs(spark, window)
    texts, first = {row.doc_id: row.text.split() for row in docs.collect()}, {}
    runs = lambda found: (tuple(found[i : i + window]) for i in range(len(found) - window + 1))
    for doc_id in sorted(texts):
        for run in runs(texts[doc_id]):
            first.setdefault(run, doc_id)
    expected = {}
    for doc_id, found in texts.items():
        gone = {i + k for i, run in enumerate(runs(found)) if first[run] < doc_id for k in range(window)}
        expected[doc_id] = len(gone), " ".join(w for i, w in enumerate(found) if i not in gone)
    assert by_id(repeats.remove_repeats(docs, window), "n_removed", "text") == expected


def test_archives_round_trip(spark):
    html = ["x\r\n\r\n", None, "", "x\r\n\r\n", "WARC/1.1\r\nContent-Length: 5\r\n\r\nq\n\n\r\n\r\n", "\n", "é\r"]
    pages = spark.createDataFrame([(i, "http://a/b c\r\nd", text) for i, text in enumerate(html)], "page_id long, url string, html string")
    path = run_folder(spark, "test")
    warc.write_archives(pages, path, "2024-01-01T00:00:00Z")
    captures = warc.captures(warc.read_records(spark, path)).collect()
    assert len(captures) == len(html)
    first: dict = {}
    for row in sorted(captures, key=lambda row: row.record_id):
        page = int(re.search(r"pageId: (\d+)", bytes(row.metadata.payload).decode())[1])
        payload = (html[page] or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.response.headers["warc-payload-digest"] == f"sha1:{digest}"
        assert row.response.payload_length == len(payload) and row.request.record_type == "request"
        if first.setdefault(payload, page) == page:
            assert row.response.record_type == "response" and bytes(row.response.payload) == payload
        else:
            assert row.response.refers_to == f"<urn:capture:{first[payload]}:response>"


def test_personal_data_patterns():
    """Addresses and numbers here are random characters, not real data."""
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    card, phone = re.compile(r"[0-9]([\x20-]?[0-9])+"), re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
    digits = lambda found: re.sub("[^0-9]", "", found[0])

    def expected(text):
        return (
            [(0, *m.span()) for m in email.finditer(text)]
            + [(1, *m.span()) for m in address.finditer(text) if all(int(x) < 256 for x in m[0].split("."))]
            + [(2, *m.span()) for m in card.finditer(text) if 16 <= len(digits(m)) <= 19 and personal.passes_luhn(digits(m))]
            + [(3, *m.span()) for m in phone.finditer(text) if 8 <= len(digits(m)) <= 15]
        )

    draw = random.Random(5)
    for _ in range(5000):
        text = "".join(draw.choice("a1@.. +-(%2") for _ in range(draw.randint(1, 30)))
        assert personal.pattern_spans(text) == expected(text)
    text = "a" * 150 + "b@c.de x" + "q" * 200 + "@a.b@c.d"
    assert personal.pattern_spans(text) == expected(text)


def test_personal_data_model(spark):
    """The key and the number are made up."""
    texts = ["call 555-123-4567 now", 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" ok', "in 1999, 250 people at 12:30", None, ""]
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    rows = docs.select("text", personal.personal_data("text", personal.train()).alias("found")).collect()
    got = {row.text: [(s.kind, row.text[s.start : s.end]) for s in row.found] for row in rows}
    assert got == {
        texts[0]: [("local_phone", "555-123-4567")],
        texts[1]: [("secret", "04dbebab91ab85687d33eeaaf9ac699e1188f962")],
        texts[2]: [], None: [], "": [],
    }


def test_numbers_in_a_long_list_are_found_whole():
    """The numbers are made up."""
    weights = personal.train()
    for before in range(60, 68):
        text = "12:30 " * before + "(555) 123-4567" + " 12:30" * 70
        assert [text[start:end] for _, start, end in personal.field_spans(text, weights)] == ["(555) 123-4567"]


def test_simhash_and_groups(spark, odd_docs):
    def expected(text):
        found = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        runs = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    got = by_id(near_copies.near_copy_groups(odd_docs), "fingerprint", "component_id")
    assert {k: v[0] & 2**64 - 1 for k, v in got.items()} == {100 - i: expected(t) for i, t in enumerate(ODD_TEXTS)}
    assert got[100][1] == got[99][1] == got[98][1] == 98 and got[91][1] == got[90][1] == 90


def test_one_row_of_each_group_of_near_copies_stays(spark):
    one, two, three, four = ("red green blue", "one two three", "north south east", "salt and pepper")
    rows = [(None, one), (None, two), (None, two), (7, three), (7, three), (7, four), (None, four), (5, "x"), (3, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_copies.without_near_copies(docs).collect()
    assert Counter(map(tuple, kept)) == Counter([(None, one), (None, two), (7, three), (7, four), (3, "x")])


@pytest.mark.parametrize("subtree_rows", [20_000, 5])
def test_near_fingerprints_link_all_within_two_bits(spark, monkeypatch, subtree_rows):
    monkeypatch.setattr(near_copies, "SUBTREE_ROWS", subtree_rows)
    draw = random.Random(8)
    values = [draw.getrandbits(64) for _ in range(60)]
    for _ in range(240):
        values.append(draw.choice(values) ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64))
    values = sorted({v - 2**64 if v >= 2**63 else v for v in values})
    near = [(a, b) for a in values for b in values if ((a ^ b) & 2**64 - 1).bit_count() <= 2]
    root, before = {v: v for v in values}, None
    while root != before:
        before = dict(root)
        for a, b in near:
            root[a] = min(root[a], root[b])
    links = near_copies.near_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    got = {row.node: row.root for row in groups.smallest_reachable(links).collect()}
    assert {v: got.get(v, v) for v in values} == root
