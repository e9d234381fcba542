"""Alignment of two tokenizers over a corpus.

Both vocabularies cut the same bytes. Wherever a token of the one ends together
with a token of the other, the two are linked. How often two entries are linked
in the whole corpus tells how well they translate into each other.

An inverted index answers that. The documents of a task are numbered in ranges.
For each pair of entries and range, a compressed bitmap holds the documents
with the pair, and further bitmaps, one per binary digit, hold how many times
more than once a document has it. Counting their bits gives a pair's documents
and links. The pairs' counts then return along the same bitmaps to the
documents. Text is read once, and no row is made per link.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starhouse.llm.tokens import blank_led_words
from starhouse.session import checkpointed, run_folder

RANGE_DOCUMENTS = 1 << 15
RANGE_LINKS = 2_000_000
#: A piece table is emptied beyond this number of pieces or characters.
MAX_PIECES, MAX_CHARACTERS = 300_000, 20_000_000
_SPARSE = RANGE_DOCUMENTS // 16  # up to here two bytes a document take less than a bit for each
_BLANK = "\N{LOWER ONE EIGHTH BLOCK}"

_INDEX = (
    "range long, position int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "a int, b int, times long, dense boolean, bits binary"
)
_SCORED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class Alignment(NamedTuple):
    """``pairs``: ``a``, ``b``, and the ``documents`` and ``links`` that hold
    them linked. ``documents``: each document's tokens, groups and scores."""

    pairs: DataFrame
    documents: DataFrame


class _Cut(NamedTuple):
    """Tokens of some text: their ids and where each ends, in bytes."""

    ids: np.ndarray
    ends: np.ndarray


class Aligner:
    """Aligns texts piece by piece. A piece starts with the blanks before a word;
    tokens of both vocabularies end at its edges, so it aligns by itself."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.first = Tokenizer.from_str(byte_level)
        self.first.no_truncation()
        self.first.no_padding()
        self.first.encode_special_tokens = True  # their strings in a text are plain text
        entries = self.first.get_vocab()
        # A byte-level entry has a character for each of its bytes.
        self.first_lengths = np.zeros(max(entries.values()) + 1, np.int64)
        self.first_lengths[list(entries.values())] = list(map(len, entries))
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.second_bytes = [self._piece_bytes(i) for i in range(self.second.get_piece_size())]
        self.second_lengths = np.array(list(map(len, self.second_bytes)))
        self._forget()

    def _piece_bytes(self, number: int) -> bytes:
        piece = self.second.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(number) else piece.replace(_BLANK, " ").encode()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.characters = 0
        self.groups: list[str | None] = []
        self.sizes = np.zeros((0, 4), np.int64)  # tokens of both, groups, place of the first link
        self.links = np.zeros(0, np.uint64)

    def _cuts(self, text: str) -> tuple[_Cut, _Cut] | None:
        """Tokens of a text that starts with a space; None if they don't spell it."""
        first = np.array(self.first.encode(text, add_special_tokens=False).ids, np.int64)
        second = self.second.encode(text[1:], num_threads=1)  # the vocabulary adds the space
        data = text.encode()
        first_ends = np.cumsum(self.first_lengths[first])
        if b"".join([self.second_bytes[i] for i in second]) != data or first_ends[-1] != len(data):
            return None
        second = np.array(second, np.int64)
        return _Cut(first, first_ends), _Cut(second, np.cumsum(self.second_lengths[second]))

    def _learn(self, pieces: list[str]) -> None:
        """Add pieces to the table: all at once where they can follow each other."""
        together = [x for x in pieces if x[-1].isalnum() or "!" <= x[-1] <= "~"]
        rest = [x for x in pieces if not (x[-1].isalnum() or "!" <= x[-1] <= "~")]
        for at in range(0, len(together), 5000):
            part = together[at : at + 5000]
            if not self._add(part):
                rest += part
        for piece in rest:
            if not self._add([piece]):
                self.numbers[piece] = len(self.groups)
                self.groups.append(None)
                self.sizes = np.append(self.sizes, [[0, 0, 0, len(self.links)]], axis=0)

    def _add(self, pieces: list[str]) -> bool:
        # A word in front keeps a line feed at the start of a piece from following the added space.
        cuts = self._cuts(" a" + "".join(pieces))
        edges = 2 + np.cumsum([0, *(len(x.encode()) for x in pieces)])
        if cuts is None or not all(np.isin(edges, cut.ends).all() for cut in cuts):
            return False
        (a, a_ends), (b, b_ends) = cuts
        common, a_at, b_at = np.intersect1d(a_ends, b_ends, return_indices=True)
        pair = a[a_at].astype(np.uint64) << np.uint64(32) | b[b_at].astype(np.uint64)
        of_common, of_a, of_b = (np.searchsorted(ends, edges, side="right") for ends in (common, a_ends, b_ends))
        a_names, b_names = list(map(str, a.tolist())), list(map(str, b.tolist()))
        a_stops, b_stops = (a_at + 1).tolist(), (b_at + 1).tolist()
        groups = [""] + [
            f"{','.join(a_names[a0:a1])}|{','.join(b_names[b0:b1])}"
            for a0, a1, b0, b1 in zip(a_stops, a_stops[1:], b_stops, b_stops[1:])
        ]
        bounds = of_common.tolist()
        self.numbers.update(zip(pieces, range(len(self.groups), len(self.groups) + len(pieces))))
        self.groups += [";".join(groups[low:high]) for low, high in zip(bounds, bounds[1:])]
        sizes = np.stack(
            [np.diff(of_a), np.diff(of_b), np.diff(of_common), len(self.links) + of_common[:-1] - of_common[0]], axis=1
        )
        self.sizes = np.concatenate([self.sizes, sizes])
        self.links = np.concatenate([self.links, pair[of_common[0] :]])
        return True

    def align(self, texts: list[str | None]) -> Iterator[tuple[tuple[int, int, int, str], np.ndarray]]:
        """For each text the tokens of both vocabularies, its groups, their
        digest, and its links (entry of the first in the upper half)."""
        if len(self.numbers) > MAX_PIECES or self.characters > MAX_CHARACTERS:
            self._forget()
        # Some entries of the second vocabulary go on after a carriage return.
        cut = [
            [] if not text else [f" {text}"] if "\r" in text else blank_led_words(f" {text}") for text in texts
        ]
        new = list({piece for pieces in cut for piece in pieces if piece not in self.numbers})
        if new:
            self.characters += sum(map(len, new))
            self._learn(new)
        for pieces in cut:
            numbers = [self.numbers[piece] for piece in pieces]
            groups = [self.groups[number] for number in numbers]
            if not groups or None in groups:
                yield (0, 0, 0, ""), self.links[:0]
                continue
            sizes = self.sizes[numbers]
            n_a, n_b, n_groups, _ = sizes.sum(axis=0).tolist()
            stops = np.cumsum(sizes[:, 2])
            at = np.repeat(sizes[:, 3] - stops + sizes[:, 2], sizes[:, 2]) + np.arange(n_groups)
            yield (n_a, n_b, n_groups, sha256(";".join(groups).encode()).hexdigest()), self.links[at]


@lru_cache(maxsize=1)
def _worker_aligner(byte_level: str, pieces: bytes) -> Aligner:
    """The aligner of this Python worker, kept from one task to the next."""
    return Aligner(byte_level, pieces)


def _bitmaps(links: list[np.ndarray]) -> Iterator[tuple[np.ndarray, int, bool, pa.Array]]:
    """The links of a range's documents as bitmaps: pairs, how many links a bit
    stands for, whether the bitmap is dense, and the bitmaps."""
    pairs, number = np.unique(np.concatenate(links), return_inverse=True)
    document = np.repeat(np.arange(len(links)), list(map(len, links)))
    held, times = np.unique(number * RANGE_DOCUMENTS + document, return_counts=True)
    times -= 1
    planes = [(0, np.ones(len(held), bool))]
    planes += [(1 << k, times >> k & 1 == 1) for k in range(int(times.max(initial=0)).bit_length())]
    for weight, chosen in planes:
        pair, document = np.divmod(held[chosen], RANGE_DOCUMENTS)
        found, start, count = np.unique(pair, return_index=True, return_counts=True)
        sparse = count <= _SPARSE
        data = document[np.repeat(sparse, count)].astype("<u2")
        offsets = np.concatenate([[0], np.cumsum(2 * count[sparse])]).astype(np.int32)
        yield pairs[found[sparse]], weight, False, pa.Array.from_buffers(
            pa.binary(), int(sparse.sum()), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        )
        bits = []
        for low, n in zip(start[~sparse].tolist(), count[~sparse].tolist()):
            flags = np.zeros(RANGE_DOCUMENTS, bool)
            flags[document[low : low + n]] = True
            bits.append(np.packbits(flags, bitorder="little").tobytes())
        yield pairs[found[~sparse]], weight, True, pa.array(bits, pa.binary())


def _documents_of(bits: bytes, dense: bool) -> np.ndarray:
    if dense:
        return np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little"))
    return np.frombuffer(bits, "<u2")


def _rows(columns: dict[str, pa.Array], count: int, schema: pa.Schema) -> pa.RecordBatch:
    """A batch of the index; columns that aren't given are null."""
    return pa.RecordBatch.from_arrays(
        [columns[field.name].cast(field.type) if field.name in columns else pa.nulls(count, field.type) for field in schema],
        schema=schema,
    )


def _index_schema() -> pa.Schema:
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}
    return pa.schema([(name, types[kind]) for name, kind in (field.split() for field in _INDEX.split(", "))])


def _write_index(docs: DataFrame, path: str, byte_level: str, pieces: bytes) -> None:
    schema = _index_schema()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _worker_aligner(byte_level, pieces)
        doc_ids, measures, links = [], [], []
        held, number, task = 0, 0, 0

        def closed() -> Iterator[pa.RecordBatch]:
            where = pa.scalar((task << 32) + number, pa.int64())
            n_a, n_b, n_groups, digests = (pa.array(list(column)) for column in zip(*measures))
            yield _rows(
                {
                    "range": pa.repeat(where, len(doc_ids)), "position": pa.array(np.arange(len(doc_ids))),
                    "doc_id": pa.array(doc_ids, pa.int64()), "n_a": n_a, "n_b": n_b, "n_groups": n_groups,
                    "n_links": n_groups, "groups_sha256": digests,
                },
                len(doc_ids), schema,
            )
            for pair, weight, dense, bits in _bitmaps(links):
                yield _rows(
                    {
                        "range": pa.repeat(where, len(pair)), "a": pa.array(pair >> np.uint64(32)),
                        "b": pa.array(pair & np.uint64(0xFFFFFFFF)), "bits": bits,
                        "times": pa.repeat(pa.scalar(weight), len(pair)), "dense": pa.repeat(pa.scalar(dense), len(pair)),
                    },
                    len(pair), schema,
                )

        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                task = part.column(0)[0].as_py()
                for doc_id, (measured, linked) in zip(part.column(1).to_pylist(), aligner.align(part.column(2).to_pylist())):
                    doc_ids.append(doc_id)
                    measures.append(measured)
                    links.append(linked)
                    held += len(linked)
                    if held >= RANGE_LINKS or len(doc_ids) == RANGE_DOCUMENTS:
                        yield from closed()
                        doc_ids, measures, links, held, number = [], [], [], 0, number + 1
        if doc_ids:
            yield from closed()

    docs.select(F.spark_partition_id(), "doc_id", "text").mapInArrow(index, _INDEX).write.parquet(path)


def align_tokenizers(docs: DataFrame, byte_level: str, piece_model: str) -> Alignment:
    """Align a byte-level vocabulary of the tokenizers library (a) with a
    sentencepiece vocabulary (b) over ``docs`` (``doc_id``, ``text``).

    Both encode each whole text behind a space, without special tokens. The
    offsets at which tokens of both end cut them into groups, and the two that
    end together are a link. Per document: the number of tokens ``n_a`` and
    ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair is linked as
    often as any other pair of their entry b), ``count_sum`` (their pairs' links
    in the corpus, summed over the links) and ``groups_sha256`` of the ids.

    A text that is null or empty, or that a vocabulary doesn't spell byte for
    byte, has zeros and an empty digest. Rows that repeat a doc_id, or have
    none, each count. Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(byte_level, encoding="utf-8") as file:
        first = file.read()
    with open(piece_model, "rb") as file:
        second = file.read()
    path = run_folder(spark, "alignment")
    _write_index(docs, path, first, second)
    index = spark.read.schema(_INDEX).parquet(path)
    postings = index.where("a is not null").select("range", "a", "b", "times", "dense", "bits")
    held = F.when(F.col("dense"), F.bitmap_count("bits")).otherwise(F.expr("octet_length(bits) div 2"))
    counted = postings.select("a", "b", "times", held.alias("held"))
    pairs = checkpointed(
        counted.groupBy("a", "b").agg(
            F.sum(F.when(F.col("times") == 0, F.col("held")).otherwise(0)).alias("documents"),
            F.sum(F.greatest("times", F.lit(1)) * F.col("held")).alias("links"),
        )
    )
    highest = pairs.groupBy("b").agg(F.max("links").alias("highest"))
    scores = checkpointed(
        pairs.join(highest, "b").select("a", "b", "links", (F.col("links") == F.col("highest")).alias("best"))
    )

    def score(documents: pa.Table, scored: pa.Table) -> pa.Table:
        documents = documents.sort_by("position")
        total, best = np.zeros(len(documents), np.int64), np.zeros(len(documents), np.int64)
        columns = (scored[name].to_pylist() for name in ("times", "dense", "bits", "links", "best"))
        found, weights, chosen = [], [], []
        for times, dense, bits, links, is_best in zip(*columns):
            found.append(_documents_of(bits, dense))
            weights.append(max(times, 1) * links)
            chosen.append(max(times, 1) * is_best)
        if found:
            lengths = list(map(len, found))
            at = np.concatenate(found).astype(np.int64)
            np.add.at(total, at, np.repeat(weights, lengths))
            np.add.at(best, at, np.repeat(chosen, lengths))
        measured = documents.append_column("n_best", pa.array(best)).append_column("count_sum", pa.array(total))
        return measured.select([field.split()[0] for field in _SCORED.split(", ")])

    returned = postings.join(scores, ["a", "b"]).select(
        F.col("range").alias("of_range"), "times", "dense", "bits", "links", "best"
    )
    measures = index.where("position is not null").select(
        "range", "position", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"
    )
    return Alignment(pairs, measures.groupBy("range").cogroup(returned.groupBy("of_range")).applyInArrow(score, _SCORED))
