"""Token ids of texts from a vocabulary file of the ``tokenizers`` library.

A text is cut into pieces at places no token can span, and a Python worker
encodes each distinct piece once. The ids are those of encoding the whole text.
"""

from __future__ import annotations

import hashlib
import os
import re
import string
from collections.abc import Iterable, Iterator
from itertools import chain, count
from unicodedata import is_normalized

import numpy as np
from tokenizers import Tokenizer

from starhouse.llm.workers import kept_in_worker

MAX_PIECES = 250_000
TEXTS_AT_ONCE = 256

# A piece of a byte-level vocabulary starts with the blanks before a word.
_BLANK_LED = re.compile(r"[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+")
# The sign comes first in the patterns, so that the search skips from one to the next.
_FULL_STOP = re.compile(rb"\.(?<=[a-z]\.)")
_COMMA = re.compile(rb",(?<=[a-z],)")
# White space beyond those four, by any of the definitions in use.
_OTHER_SPACE = re.compile(
    r"[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200f\u2028\u2029\u202f\u205f\u2060\u3000\ufeff]"
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: $TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> tuple[str, str]:
    """Content of a vocabulary file and the digest that names its version."""
    with open(path, encoding="utf-8") as file:
        content = file.read()
    return content, hashlib.sha256(content.encode()).hexdigest()


def words(text: str) -> list[bytes]:
    """Pieces for a vocabulary that drops white space and case and keeps
    letters apart from punctuation. Lower case and a cut before full stops and
    commas leave fewer distinct pieces; a text that may name a special token
    is only cut at blanks."""
    data = text.encode()
    if b"<|" not in data:
        data = _COMMA.sub(b" ,", _FULL_STOP.sub(b" .", data.lower()))
    return data.split()


def blank_led_words(text: str) -> list[str]:
    """Pieces for a byte-level vocabulary, which joins blanks to the word after
    them. A text with unusual white space is one piece."""
    return [text] if _OTHER_SPACE.search(text) else _BLANK_LED.findall(text)


class _Numbers(dict):
    """Numbers pieces in order of appearance and notes the new ones."""

    def __init__(self, pieces: Iterable[str | bytes] = ()) -> None:
        super().__init__(zip(pieces, count()))
        self.new: list[str | bytes] = []

    def __missing__(self, piece: str | bytes) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number


class Encoder:
    """Encodes texts piece by piece and keeps what it learns: up to
    ``MAX_PIECES`` pieces, of which the rarer half is dropped when they are exceeded.

    ``letters_apart`` says that the vocabulary is byte-level, composes and
    lower-cases its input, and keeps letters apart from all else. A word of
    lower-case letters then needs no preparation, also with punctuation after it,
    and goes straight to the vocabulary's merges."""

    def __init__(self, vocabulary: str, cut, letters_apart: bool = False) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cut = cut
        self.letters_apart = letters_apart
        self.units = _byte_units()
        self.numbers = _Numbers()
        self.uses = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.starts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, new: list[str | bytes]) -> None:
        lengths, ids = self._encoded([piece if isinstance(piece, str) else piece.decode() for piece in new])
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(lengths) - lengths)
        self.lengths = np.append(self.lengths, lengths)
        self.uses = np.append(self.uses, np.zeros(len(new), np.int64))
        self.ids = np.append(self.ids, ids)

    def _encoded(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each piece, and all ids."""
        words, tails = [""] * len(pieces), pieces
        if self.letters_apart:
            words = [piece.rstrip(string.punctuation) for piece in pieces]
            words = [word if _is_plain(word) else "" for word in words]
            tails = [piece[len(word) :] for piece, word in zip(pieces, words)]
        distinct = list(dict.fromkeys(tails))
        encoded = self.tokenizer.encode_batch_fast(distinct, add_special_tokens=False)
        tail_ids = dict(zip(distinct, [found.ids for found in encoded]))
        merge = self.tokenizer.model.tokenize
        units = " ".join(words).encode().decode("latin-1").translate(self.units).split(" ")
        found = [
            [token.id for token in merge(word)] + tail_ids[tail] if word else tail_ids[tail]
            for word, tail in zip(units, tails)
        ]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return lengths, np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))

    def _forget_rare(self) -> None:
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: MAX_PIECES // 2])
        pieces = list(self.numbers)
        self.numbers = _Numbers(pieces[number] for number in kept.tolist())
        self.ids = self._ids(kept)
        self.lengths, self.uses = self.lengths[kept], self.uses[kept] // 2
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _pieces(self, texts: list[str]) -> list[np.ndarray]:
        """The numbers of each text's pieces."""
        if len(self.numbers) > MAX_PIECES:
            self._forget_rare()
        cut = map(self.cut, texts)
        numbers = [np.fromiter(map(self.numbers.__getitem__, pieces), np.int64, len(pieces)) for pieces in cut]
        new, self.numbers.new = self.numbers.new, []
        for at in range(0, len(new), 20_000):
            self._learn(new[at : at + 20_000])
        self.uses += np.bincount(np.concatenate(numbers), minlength=len(self.uses))
        return numbers

    def _ids(self, numbers: np.ndarray) -> np.ndarray:
        lengths = self.lengths[numbers]
        ends = np.cumsum(lengths)
        return self.ids[np.repeat(self.starts[numbers] - ends + lengths, lengths) + np.arange(lengths.sum())]

    def count(self, texts: list[str]) -> list[int]:
        """Number of ids of each text."""
        return [int(self.lengths[numbers].sum()) for numbers in self._pieces(texts)]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers."""
        return map(self._ids, self._pieces(texts))


def _is_plain(word: str) -> bool:
    """Only letters, which lower case and composition leave as they are."""
    if word.isascii():
        return word.isalpha() and word.islower()
    return word.isalpha() and word == word.lower() and is_normalized("NFC", word)


def _byte_units() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary;
    printable bytes stand for themselves. The space stays, to cut at."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = count(256)
    units = {byte: chr(byte if byte in printable else next(others)) for byte in range(256)}
    return units | {32: " "}


def worker_encoder(vocabulary: str, version: str, cut, letters_apart: bool = False) -> Encoder:
    """The encoder of this Python worker, kept from one task to the next."""
    return kept_in_worker(f"encoder {version}", lambda: Encoder(vocabulary, cut, letters_apart))
