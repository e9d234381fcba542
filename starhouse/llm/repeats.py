"""Removal of passages that repeat an earlier document word for word.

Fixed blocks anchor the search. Every document is cut into blocks of half a
window, side by side, and these are indexed; every run of that many words, at
any place of any document, probes the index. A repeated window holds at least
one whole block, so each repeat is hit. Around the hits, whole windows are
compared across documents, and overlapping repeated windows join into maximal
repeats.

Documents are dealt into shards of bounded size. Tasks exchange sorted arrays
of 64-bit window hashes, grouped by their leading bits, where a shard names
each hash once however often it occurs there: a passage shared by a third of
all documents costs one entry per shard and no list of its documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_BYTES = 8 << 20
GROUP_HASHES = 4_000_000
_CHUNK = 1 << 20
_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BACK = pow(_STEP, -1, 1 << 64)
_NO_ID = np.iinfo(np.int64).max


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _word_hashes(text: bytes) -> np.ndarray:
    """A hash per word of a text whose words each end in one space."""
    letters = np.frombuffer(text, np.uint8)
    ends = np.flatnonzero(letters == 32)
    starts = np.append(0, ends[:-1] + 1)
    lengths = ends + 1 - starts
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    weighed = _mixed(letters + np.uint64(1)) * _powers(_STEP, int(lengths.max()))[place]
    return _mixed(np.add.reduceat(weighed, starts))


class _Shard:
    """The words of some documents, and hashes of their windows.

    ``first`` has each document's first word in the running word numbers of
    the shard; ``ids`` has its doc_id, the largest number standing for null.
    """

    def __init__(self, table: pa.Table) -> None:
        self.doc_ids = table["doc_id"]
        self.ids = self.doc_ids.fill_null(_NO_ID).to_numpy()
        texts = (value.as_py() or "" for value in table["text"])
        self.texts = [b" ".join(text.encode().split()) for text in texts]
        sizes = [text.count(b" ") + 1 if text else 0 for text in self.texts]
        self.sizes = np.array(sizes, np.int64)
        self.first = np.cumsum(self.sizes) - self.sizes
        hashes, held, size = [np.zeros(0, np.uint64)], [], 0
        for text in self.texts:
            if text:
                held.append(text)
                size += len(text)
            if size > _CHUNK:
                hashes.append(_word_hashes(b" ".join(held) + b" "))
                held, size = [], 0
        if held:
            hashes.append(_word_hashes(b" ".join(held) + b" "))
        self.words = np.concatenate(hashes)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, document and hash of every run of ``length`` words inside a document."""
        n = len(self.words)
        if n < length:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
        sums = np.append(np.uint64(0), np.cumsum(self.words * _powers(_STEP, n)))
        hashes = _mixed((sums[length:] - sums[:-length]) * _powers(_BACK, n)[: n - length + 1])
        doc = np.repeat(np.arange(len(self.sizes)), self.sizes)[: n - length + 1]
        inside = np.flatnonzero(np.arange(n - length + 1) + length <= (self.first + self.sizes)[doc])
        return inside, doc[inside], hashes[inside]


def _runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts in a sorted array."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)


def _dealt(shard: int, hashes: np.ndarray, bits: int, **columns: np.ndarray) -> pa.Table:
    """One row per group of leading bits, with the sorted hashes and what belongs to them."""
    groups = (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)
    starts = _runs(groups)
    cuts = list(zip(starts.tolist(), [*starts[1:].tolist(), len(hashes)]))
    return pa.table(
        {"shard": pa.array([shard] * len(cuts), pa.int64()), "part": pa.array(groups[starts], pa.int64())}
        | {
            name: pa.array([values[a:b].tobytes() for a, b in cuts], pa.binary())
            for name, values in ({"hashes": hashes} | columns).items()
        }
    )


def _gathered(rows: pa.Table, name: str, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(rows[name].to_pylist()), dtype)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    known = np.sort(known)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _answers(rows: pa.Table, owner: np.ndarray, values: np.ndarray) -> pa.Table:
    """The chosen hashes by the shard that is to get them."""
    order = np.argsort(owner, kind="stable")
    owner, values = owner[order], values[order]
    starts = _runs(owner)
    ends = [*starts[1:].tolist(), len(owner)]
    return pa.table(
        {
            "shard": pa.array(owner[starts], pa.int64()),
            "hashes": pa.array([values[a:b].tobytes() for a, b in zip(starts.tolist(), ends)], pa.binary()),
        }
    )


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Every document without the passages an earlier document has.

    A word goes if a window of ``window`` consecutive words covers it whose
    words also stand in a row in a document with a smaller doc_id. Windows are
    judged on the input, not on what is left of it.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` (the maximal
    repeats as structs ``start`` and ``end`` in words, end exclusive) and
    ``text``, the kept words joined by one space. A null text has no words.
    Rows that share a doc_id are one document; rows without one come last.
    Other columns are ignored.
    """
    block = (window + 1) // 2
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, -(-size // SHARD_BYTES))
    bits = max(0, int(size // 6 // GROUP_HASHES).bit_length())
    low = np.uint64(32 - bits)

    def short(hashes: np.ndarray) -> np.ndarray:
        """The 32 bits after the leading ones; anchors may hit by chance, windows may not."""
        return (hashes >> low).astype(np.uint32)

    def anchors(key: tuple, table: pa.Table) -> pa.Table:
        shard = _Shard(table)
        start, doc, hashes = shard.windows(block)
        order = np.argsort(hashes, kind="stable")
        hashes, ids = hashes[order], shard.ids[doc][order]
        indexed = ((start - shard.first[doc]) % block == 0)[order]
        runs = _runs(hashes)
        if not len(runs):
            return _dealt(0, hashes, bits, flags=np.zeros(0, np.uint8))
        several = np.maximum.reduceat(ids, runs) != np.minimum.reduceat(ids, runs)
        flags = np.logical_or.reduceat(indexed, runs) + 2 * several.astype(np.uint8)
        rows = _dealt(key[0].as_py(), hashes[runs], bits, flags=flags.astype(np.uint8))
        packed = [short(np.frombuffer(x, np.uint64)).tobytes() for x in rows["hashes"].to_pylist()]
        return rows.set_column(2, "hashes", pa.array(packed, pa.binary()))

    def shared_anchors(key: tuple, rows: pa.Table) -> pa.Table:
        counts = [len(x) // 4 for x in rows["hashes"].to_pylist()]
        owner = np.repeat(rows["shard"].to_numpy(), counts)
        hashes, flags = _gathered(rows, "hashes", np.uint32), _gathered(rows, "flags", np.uint8)
        order = np.argsort(hashes, kind="stable")
        runs = _runs(hashes[order])
        lengths = np.diff(np.append(runs, len(hashes)))
        flag = np.bitwise_or.reduceat(flags[order], runs)
        hit = np.repeat((flag & 1 > 0) & ((lengths > 1) | (flag & 2 > 0)), lengths)
        chosen = order[hit]
        part = np.uint64(key[0].as_py()) << np.uint64(32)
        return _answers(rows, owner[chosen], part | hashes[chosen].astype(np.uint64))

    def candidates(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        shard = _Shard(table)
        start, _, hashes = shard.windows(block)
        hits = np.zeros(len(shard.words) + 1, np.int64)
        prefix = hashes >> low
        hits[start[_among(prefix, _gathered(answers, "hashes", np.uint64))] + 1] = 1
        hits = np.cumsum(hits)
        start, doc, hashes = shard.windows(window)
        near = hits[start + window - block + 1] > hits[start]
        hashes, ids = hashes[near], shard.ids[doc[near]]
        order = np.argsort(hashes, kind="stable")
        hashes, ids = hashes[order], ids[order]
        runs = _runs(hashes)
        first = np.minimum.reduceat(ids, runs) if len(runs) else ids
        return _dealt(key[0].as_py() if len(runs) else 0, hashes[runs], bits, first=first)

    def later_copies(key: tuple, rows: pa.Table) -> pa.Table:
        counts = [len(x) // 8 for x in rows["hashes"].to_pylist()]
        owner = np.repeat(rows["shard"].to_numpy(), counts)
        hashes, first = _gathered(rows, "hashes", np.uint64), _gathered(rows, "first", np.int64)
        order = np.lexsort((first, hashes))
        later = np.ones(len(order), bool)
        later[_runs(hashes[order])] = False
        chosen = order[later]
        return _answers(rows, owner[chosen], hashes[chosen])

    def removed(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        shard = _Shard(table)
        start, doc, hashes = shard.windows(window)
        repeated = _among(hashes, _gathered(answers, "hashes", np.uint64))
        order = np.argsort(hashes, kind="stable")
        runs = _runs(hashes[order])
        if len(runs):
            ids = shard.ids[doc][order]
            lengths = np.diff(np.append(runs, len(order)))
            repeated[order[ids > np.repeat(np.minimum.reduceat(ids, runs), lengths)]] = True
        edges = np.zeros(len(shard.words) + 1, np.int64)
        np.add.at(edges, start[repeated], 1)
        np.add.at(edges, start[repeated] + window, -1)
        gone = np.cumsum(edges[:-1]) > 0
        kept, spans, counts = [], [], []
        for text, first, size in zip(shard.texts, shard.first.tolist(), shard.sizes.tolist()):
            mine = gone[first : first + size]
            counts.append(int(mine.sum()))
            if not counts[-1]:
                kept.append(text)
                spans.append([])
                continue
            turns = np.flatnonzero(np.diff(mine, prepend=False, append=False)).reshape(-1, 2).tolist()
            words, parts, at = text.split(b" "), [], 0
            for a, b in turns:
                parts += words[at:a]
                at = b
            kept.append(b" ".join(parts + words[at:]))
            spans.append([{"start": a, "end": b} for a, b in turns])
        return pa.table(
            {
                "doc_id": shard.doc_ids, "n_words": pa.array(shard.sizes), "n_removed": pa.array(counts, pa.int64()),
                "repeats": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                "text": pa.array(kept, pa.binary()).cast(pa.string()),
            }
        )

    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard"))
    by_shard = lambda df: df.groupBy("shard")
    answer = "shard long, hashes binary"
    shared = (
        by_shard(dealt).applyInArrow(anchors, "shard long, part long, hashes binary, flags binary")
        .groupBy("part").applyInArrow(shared_anchors, answer)
    )
    later = (
        by_shard(dealt).cogroup(by_shard(shared))
        .applyInArrow(candidates, "shard long, part long, hashes binary, first binary")
        .groupBy("part").applyInArrow(later_copies, answer)
    )
    return by_shard(dealt).cogroup(by_shard(later)).applyInArrow(
        removed,
        "doc_id long, n_words long, n_removed long, repeats array<struct<start: int, end: int>>, text string",
    )
