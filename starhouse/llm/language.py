"""Language identification with segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public vocabulary.
A word can be cut into pieces in many ways; its probability under a language
is the sum over all of them, which a forward pass computes. A text belongs to
the language under which its words are most probable.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.workers import kept_in_worker, limit_batches

UNDETERMINED = "und"
START = "\N{LOWER ONE EIGHTH BLOCK}"  # marks the start of a word in the vocabulary
LONGEST = 32  # letters up to which runs are scored side by side, and learned from in one part
MAX_WORDS = 200_000
_LETTERS = regex.compile(r"\p{L}+")


class Vocabulary(NamedTuple):
    """Pieces by the hash of their letters: ``keys`` are sorted, ``numbers`` has
    a piece's row, or -1 for letters that only begin pieces."""

    keys: np.ndarray
    numbers: np.ndarray
    size: int


class Model(NamedTuple):
    """``probabilities`` has a row per piece and a column per language. The
    last row is for a letter outside the vocabulary."""

    languages: list[str]
    vocabulary: Vocabulary
    probabilities: np.ndarray


def _longer(hashes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Hashes of strings with one more letter at the end."""
    mixed = (hashes ^ letters) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ mixed >> np.uint64(29)


def read_pieces(path: str) -> Vocabulary:
    """The pieces of a sentencepiece file."""
    file = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces: dict[str, int] = {}
    for i in range(file.get_piece_size()):
        if not (file.is_control(i) or file.is_unknown(i) or file.is_byte(i)):
            pieces[file.id_to_piece(i)] = len(pieces)
    size = len(pieces)
    for piece in list(pieces):
        for end in range(1, len(piece)):
            pieces.setdefault(piece[:end], -1)
    keys = np.zeros(len(pieces), np.uint64)
    for length in range(max(map(len, pieces))):
        rows = [(i, ord(piece[length])) for i, piece in enumerate(pieces) if len(piece) > length]
        at, letters = np.array(rows, np.uint64).T
        keys[at.astype(np.int64)] = _longer(keys[at.astype(np.int64)], letters)
    order = np.argsort(keys)
    return Vocabulary(keys[order], np.array(list(pieces.values()))[order], size)


def _runs(word: str) -> list[str]:
    """The runs of letters of a word, each with the start mark."""
    return [START + run for run in _LETTERS.findall(word.lower())]


class _Lattice:
    """All ways to cut some words: edges from letter to letter, by end."""

    def __init__(self, words: list[str], vocabulary: Vocabulary) -> None:
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
        word = np.repeat(np.arange(len(words)), self.lengths)
        stop = np.cumsum(self.lengths)[word]
        at, hashes = np.arange(len(letters)), np.zeros(len(letters), np.uint64)
        found_at, found_piece, found_length = [], [], []
        length = 0
        while len(at):
            hashes = _longer(hashes, letters[at + length])
            length += 1
            place = np.minimum(np.searchsorted(vocabulary.keys, hashes), len(vocabulary.keys) - 1)
            known = vocabulary.keys[place] == hashes
            piece = np.where(known, vocabulary.numbers[place], -1)
            if length == 1:
                piece = np.where(piece < 0, vocabulary.size, piece)
            whole = piece >= 0
            found_at.append(at[whole])
            found_piece.append(piece[whole])
            found_length.append(np.full(whole.sum(), length))
            longer = known & (at + length < stop[at])
            at, hashes = at[longer], hashes[longer]
        at, piece, length = map(np.concatenate, (found_at or [at], found_piece or [at], found_length or [at]))
        start = at - (stop - self.lengths[word])[at]
        order = np.argsort((start + length).astype(np.int32), kind="stable")
        self.end, self.start = (start + length)[order], start[order]
        self.word, self.piece = word[at][order], piece[order]
        longest = int(self.lengths.max(initial=0))
        self.bounds = np.searchsorted(self.end, np.arange(1, longest + 2))

    def forward(self, probabilities: np.ndarray) -> np.ndarray:
        """Probability of each beginning of each word, per language."""
        n = len(self.lengths)
        reached = np.zeros((len(self.bounds), n, probabilities.shape[1]))
        reached[0] = 1
        for end in range(1, len(self.bounds)):
            part = slice(self.bounds[end - 1], self.bounds[end])
            arriving = reached[self.start[part], self.word[part]] * probabilities[self.piece[part]]
            for k in range(arriving.shape[1]):
                reached[end, :, k] = np.bincount(self.word[part], arriving[:, k], n)
        return reached

    def log_probabilities(self, probabilities: np.ndarray) -> np.ndarray:
        """Log-probability of each word per language, for words of any length.
        Only the states that a piece can still start from are kept, and scaled
        up before they vanish."""
        n, languages = len(self.lengths), probabilities.shape[1]
        kept = int((self.end - self.start).max(initial=0)) + 1
        reached = np.zeros((kept, n, languages))
        reached[0] = 1
        scale, found = np.zeros((n, languages)), np.zeros((n, languages))
        for end in range(1, len(self.bounds)):
            part = slice(self.bounds[end - 1], self.bounds[end])
            arriving = reached[self.start[part] % kept, self.word[part]] * probabilities[self.piece[part]]
            state = np.zeros((n, languages))
            np.add.at(state, self.word[part], arriving)
            reached[end % kept] = state
            ending = self.lengths == end
            found[ending] = np.log(state[ending]) + scale[ending]
            vanishing = (state > 0) & (state < 1e-100)
            reached[:, vanishing] /= state[vanishing]
            scale[vanishing] += np.log(state[vanishing])
        return found

    def word_probabilities(self, reached: np.ndarray) -> np.ndarray:
        return reached[self.lengths, np.arange(len(self.lengths))]

    def expected_counts(self, probabilities: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece is expected among ``weights`` (words by language)."""
        reached = self.forward(probabilities)
        n = len(self.lengths)
        left = np.zeros_like(reached)
        left[self.lengths, np.arange(n)] = weights / self.word_probabilities(reached)
        counts = np.zeros_like(probabilities)
        for end in range(len(self.bounds) - 1, 0, -1):
            part = slice(self.bounds[end - 1], self.bounds[end])
            start, word, piece = self.start[part], self.word[part], self.piece[part]
            leaving = left[end, word] * probabilities[piece]
            np.add.at(counts, piece, leaving * reached[start, word])
            np.add.at(left, (start, word), leaving)
        return counts


def train(
    labelled: DataFrame, vocabulary: str, docs_per_language: int = 400, rounds: int = 3, seed: int = 5
) -> Model:
    """Learn piece probabilities from rows with ``doc_id``, ``text`` and ``lang``.

    The model is fitted on a bounded sample: about ``docs_per_language``
    documents of each language, picked by a hash of doc_id and read whole.
    Runs of more than ``LONGEST`` letters are learned from in parts.
    Rows without text or language are ignored. Without any labelled row the
    model knows no language.
    """
    usable = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = {row.lang: row["count"] for row in usable.groupBy("lang").count().collect()}
    languages = sorted(counts)
    pieces = read_pieces(vocabulary)
    size = pieces.size + 1
    if not languages:
        return Model([], pieces, np.ones((size, 0)))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000))
    share = F.create_map(
        *[F.lit(x) for lang in languages for x in (lang, int(1e6 * min(1, docs_per_language / counts[lang])) + 1)]
    )
    words = (
        usable.where(draw < share[F.col("lang")])
        .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
        .groupBy("lang", "word")
        .count()
        .toArrow()
    )
    numbers: dict[str, int] = {}
    rows, columns, weights = [], [], []
    for lang, word, count in zip(*(words[name].to_pylist() for name in ("lang", "word", "count"))):
        letters = "".join(_runs(word)).replace(START, "")
        for at in range(0, len(letters), LONGEST):
            part = START + letters[at : at + LONGEST]
            rows.append(numbers.setdefault(part, len(numbers)))
            columns.append(languages.index(lang))
            weights.append(count)
    seen = np.zeros((len(numbers), len(languages)))
    np.add.at(seen, (rows, columns), weights)
    probabilities = np.full((size, len(languages)), 1 / size)
    names = list(numbers)
    for _ in range(rounds):
        expected = np.zeros_like(probabilities)
        for at in range(0, len(names), 20_000):
            lattice = _Lattice(names[at : at + 20_000], pieces)
            expected += lattice.expected_counts(probabilities, seen[at : at + 20_000])
        # Pieces a language has not shown keep a share of their frequency in all languages.
        common = (expected.sum(axis=1, keepdims=True) + 0.1) / (expected.sum() + 0.1 * size)
        smoothing = 0.01 * expected.sum(axis=0) + 1
        probabilities = (expected + smoothing * common) / (expected.sum(axis=0) + smoothing)
    return Model(languages, pieces, probabilities)


class _Scorer:
    """Log-probabilities of words by language, kept for up to ``MAX_WORDS`` words."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.numbers: dict[bytes, int] = {}
        self.table = np.zeros((0, len(model.languages) + 1))

    def score(self, texts: list[bytes]) -> list[tuple[str, float]]:
        if len(self.numbers) > MAX_WORDS:
            self.numbers, self.table = {}, self.table[:0]
        split = [text.split() for text in texts]
        new = list({word for words in split for word in words if word not in self.numbers})
        if new:
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
            self.table = np.concatenate([self.table, self._rows(new)])
        return [self._best(words) for words in split]

    def _rows(self, words: list[bytes]) -> np.ndarray:
        """For each word the log-probability per language, and its number of letter runs."""
        parts = [_runs(word.decode(errors="replace")) for word in words]
        distinct = {part: i for i, part in enumerate(dict.fromkeys(x for row in parts for x in row))}
        names, scores = list(distinct), np.zeros((len(distinct), self.table.shape[1]))
        short = np.array([len(name) <= LONGEST + 1 for name in names], bool)
        for chosen in (np.flatnonzero(short), np.flatnonzero(~short)):
            for at in range(0, len(chosen), 5_000):
                part = chosen[at : at + 5_000]
                lattice = _Lattice([names[i] for i in part], self.model.vocabulary)
                if short[part[0]]:
                    reached = lattice.forward(self.model.probabilities)
                    scores[part, :-1] = np.log(lattice.word_probabilities(reached))
                else:
                    scores[part, :-1] = lattice.log_probabilities(self.model.probabilities)
        scores[:, -1] = 1
        owner = np.repeat(np.arange(len(words)), [len(row) for row in parts])
        flat = scores[[distinct[x] for row in parts for x in row]].reshape(-1, scores.shape[1])
        return np.stack([np.bincount(owner, column, len(words)) for column in flat.T], axis=1)

    def _best(self, words: list[bytes]) -> tuple[str, float]:
        total = self.table[[self.numbers[word] for word in words]].sum(axis=0)
        if not total[-1] or not self.model.languages:
            return UNDETERMINED, 0.0
        likelihood = np.exp(total[:-1] - total[:-1].max())
        best = int(likelihood.argmax())
        return self.model.languages[best], float(likelihood[best] / likelihood.sum())


def language_of(text: Column | str, model: Model) -> Column:
    """Struct of ``lang`` and ``score``, the language's share of the probability.

    A null text and one without letters are ``und`` with score 0. Languages of
    equal probability go to the first in code point order.
    """
    limit_batches(SparkSession.active())
    version = hashlib.sha256(repr(model.languages).encode() + model.probabilities.tobytes()).hexdigest()

    @F.arrow_udf("lang string, score double")
    def languages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = kept_in_worker(f"languages {version}", lambda: _Scorer(model))
        for texts in batches:
            found = []
            for at in range(0, len(texts), 500):
                part = texts[at : at + 500].cast(pa.large_binary()).to_pylist()
                found += scorer.score([value or b"" for value in part])
            yield pa.StructArray.from_arrays(
                [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                ["lang", "score"],
            )

    return languages(text)
