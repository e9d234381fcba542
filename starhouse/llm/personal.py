"""Personal data in texts: fixed patterns, and a semi-Markov conditional random
field for what the patterns cannot describe.

The patterns find e-mail addresses, IPv4 addresses, payment cards and
international phone numbers. The field scores whole candidate spans of a few
words (their shape, digits, length and the word before them) and chooses
boundaries and types of all spans of a passage together, by dynamic
programming over segments of bounded length. It adds national phone numbers
and secrets such as keys and passwords. Passages without a digit or an ``@``
hold no candidate and cost one scan.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PATTERN_KINDS = ("email", "ip", "card", "phone")
FIELD_KINDS = ("local_phone", "secret")
KINDS = PATTERN_KINDS + FIELD_KINDS
LONGEST_SPAN = 4  # words

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")
_BLANK = r"\x20\x09-\x0D"
# A word with a digit or an @; possessive, so that long words cost one pass.
_CLUE = re.compile(rf"(?<![^{_BLANK}])[^{_BLANK}0-9@]*+[0-9@][^{_BLANK}]*+")
_LABEL = re.compile(r"(?i)(pass(word|wd)?|secret|token|api|key|auth|credential|pwd|bearer)")
_CALL = re.compile(r"(?i)(tel|phone|call|fax|mobile|cell|whatsapp|dial)")
_BEFORE = re.compile(rf"[^{_BLANK}]+[{_BLANK}=:]*(?:[=:]+[{_BLANK}]*)?\Z")


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ with a domain after it, and the run of address characters before
    it: the leftmost match, found without trying every start of a long run."""
    free = 0
    at = text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        if domain:
            start = at
            while start > free:
                low = max(free, start - 64)
                local = _LOCAL.search(text[low:start])
                if not local:
                    break
                start = low + local.start()
                if local.start():
                    break
            if start < at:
                yield start, domain.end()
                free = domain.end()
                at = domain.end() - 1
        at = text.find("@", at + 1)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of the patterns' spans, by kind and start."""
    spans = [(0, *span) for span in _emails(text)]
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in found[0].split(".")):
            spans.append((1, *found.span()))
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 16:
            digits = _NOT_DIGIT.sub("", found[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((2, *found.span()))
    if "+" in text:
        for found in _PHONE.finditer(text):
            if 8 <= len(_NOT_DIGIT.sub("", found[0])) <= 15:
                spans.append((3, *found.span()))
    return spans


def _features(span: str, words: int, before: str) -> np.ndarray:
    """Features of a whole span of ``words`` words and the word before it."""
    digits = sum(c.isdigit() for c in span)
    letters = sum(c.isalpha() for c in span)
    bare = span.strip("\"'`.,;:()[]{}<>")
    code = re.fullmatch(r"[A-Za-z0-9_/+=.-]+", bare) is not None
    mixed = min(digits, letters)
    groups = re.findall(r"[0-9]+", span)
    return np.array(
        [
            1.0,
            words > 1,
            words > 2,
            7 <= digits <= 11 and not letters,
            digits == 10 and not letters,
            digits > 11,
            digits < 7,
            letters == 0,
            len(groups) == 3 and len(groups[-1]) == 4 and len(groups[0]) == 3,
            "(" in span,
            bool(re.search(r"[/:,$%€£]", bare)),
            bare.count("."),
            "@" in span,
            code and len(bare) >= 16 and mixed >= 4,
            code and len(bare) >= 24 and mixed >= 4,
            code and words == 1 and len(bare) >= 8 and mixed >= 2,
            bool(_LABEL.search(before)),
            bool(_LABEL.search(before)) and words == 1 and len(bare) >= 8,
            bool(_CALL.search(before)),
            span[:1] in "\"'",
            span.startswith("+"),
        ],
        float,
    )


def _segments(text: str, words: list[tuple[int, int]], before: str) -> list[tuple[int, int, np.ndarray]]:
    """Candidate segments (first word, word after the last, features)."""
    found = []
    for first in range(len(words)):
        context = before if first == 0 else text[slice(*words[first - 1])]
        for last in range(first, min(len(words), first + LONGEST_SPAN)):
            span = text[words[first][0] : words[last][1]]
            found.append((first, last + 1, _features(span, last - first + 1, context)))
    return found


def _gradient(n: int, segments: list, weights: np.ndarray, truth: set) -> np.ndarray:
    """Gradient of the log-likelihood of the true segments."""
    scored = [(a, b, f, weights @ f) for a, b, f in segments]
    ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
    ahead[0] = behind[n] = 0.0
    for a, b, _, values in scored:
        options = np.append(values, 0.0) if b == a + 1 else values
        ahead[b] = np.logaddexp(ahead[b], ahead[a] + np.logaddexp.reduce(options))
    for a, b, _, values in reversed(scored):
        options = np.append(values, 0.0) if b == a + 1 else values
        behind[a] = np.logaddexp(behind[a], behind[b] + np.logaddexp.reduce(options))
    gradient = np.zeros_like(weights)
    for a, b, features, values in scored:
        share = np.exp(ahead[a] + behind[b] + values - ahead[n])
        for kind in range(len(weights)):
            gradient[kind] += ((a, b, kind + 1) in truth) * features - share[kind] * features
    return gradient


def _examples(count: int, draw: random.Random) -> Iterator[tuple[str, list[str], int]]:
    """Made-up passages (word before, words, kind or 0; an entity covers all words)."""
    digits = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    code = lambda n: "".join(draw.choice("0123456789abcdefghijklmnopqrstuvwxyzABCDEF") for _ in range(n - 3)) + digits(2) + "x"
    hexes = lambda n: "".join(draw.choice("0123456789abcdef") for _ in range(n - 4)) + digits(2) + "af"
    for _ in range(count):
        a, b, c = digits(3), digits(3), digits(4)
        plain = draw.choice(["about", "the", "in", "was", "and", "que", "der", "page"])
        yield draw.choice([plain, "phone", "call", "Tel:"]), draw.choice(
            [[f"({a})", f"{b}-{c}"], [f"{a}-{b}-{c}"], [f"{a}.{b}.{c}"], [a, b, c], [f"({a})", b, c]]
        ), 1
        yield draw.choice(["token =", "password:", "api_key =", "secret"]), [
            draw.choice(['"{}"', "{}", "'{}'"]).format(draw.choice([code, hexes])(draw.choice([10, 16, 24, 40])))
        ], 2
        yield plain, [draw.choice([code, hexes])(draw.choice([32, 40, 64]))], 2
        for other in (
            [digits(4)], [f"{digits(2)}:{digits(2)}"], [f"${digits(3)}.{digits(2)}"], [f"{digits(4)}-{digits(2)}-{digits(2)}"],
            [digits(draw.choice([1, 2, 3, 5, 6, 8, 12, 16]))], [f"{digits(1)}.{digits(1)}.{digits(2)}"], [f"{digits(2)}th"],
            [digits(2), digits(2)], [f"{digits(3)},{digits(3)}"], [f"covid{digits(2)}"], [f"@name{digits(2)}"],
            [f"{digits(2)}/{digits(2)}/{digits(4)}"], [digits(4), digits(4), digits(4), digits(4)],
            [f"A{digits(1)}", digits(3)], [f"{digits(3)}%"], [digits(3), digits(3)], [f"page{digits(3)}.html"],
        ):
            yield plain, other, 0


def train(examples: int = 60, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """Weights (kind by feature), fitted to made-up passages."""
    passages = []
    for before, words, kind in _examples(examples, random.Random(seed)):
        text = " ".join(words)
        ends = np.cumsum([len(word) + 1 for word in words]) - 1
        places = [(int(end) - len(word), int(end)) for end, word in zip(ends, words)]
        passages.append((len(words), _segments(text, places, before), {(0, len(words), kind)} if kind else set()))
    weights = np.zeros((len(FIELD_KINDS), len(passages[0][1][0][2])))
    order = random.Random(seed)
    for turn in range(rounds):
        order.shuffle(passages)
        for passage in passages:
            weights += 0.3 / (1 + turn) * (_gradient(*passage[:2], weights, passage[2]) - 1e-4 * weights)
    return weights


def field_spans(text: str, weights: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(kind number, start, end) of the field's spans, quotes and punctuation trimmed.

    The best cut of each passage into entities and single other words. Only
    the last ``LONGEST_SPAN`` words are held, each with the best score of all
    before it and the entities chosen there, as a chain that the cuts share.
    """
    words: list[tuple[int, int, str]] = []  # start, end and the text before
    cuts: list[tuple[float, tuple | None]] = [(0.0, None)]  # before each word, and after the last
    for found in _CLUE.finditer(text):
        start, end = found.span()
        if words and text[words[-1][1] : start].strip(" \t"):
            yield from _entities(text, cuts[-1][1])
            words, cuts = [], [(0.0, None)]
        if words:
            before = text[slice(*words[-1][:2])]
        else:
            label = _BEFORE.search(text[max(0, start - 40) : start])
            before = label[0] if label else ""
        words.append((start, end, before))
        best, chain = -np.inf, None
        for place, (first, _, context) in enumerate(words):
            count = len(words) - place
            score, earlier = cuts[place]
            for kind, value in enumerate([0.0, *(weights @ _features(text[first:end], count, context))]):
                if (kind or count == 1) and score + value > best:
                    best, chain = score + value, (earlier, kind, first, end) if kind else earlier
        cuts.append((best, chain))
        if len(words) == LONGEST_SPAN:
            del words[0], cuts[0]
    yield from _entities(text, cuts[-1][1])


def _entities(text: str, chain: tuple | None) -> Iterator[tuple[int, int, int]]:
    chosen = []
    while chain:
        chain, *entity = chain
        chosen.append(entity)
    for kind, start, end in reversed(chosen):
        while start < end and text[start] in "\"'`<[{":
            start += 1
        while end > start and text[end - 1] in "\"'`>]},.;:!?":
            end -= 1
        if end > start:
            yield len(PATTERN_KINDS) + kind - 1, start, end


def find_spans(text: str, weights: np.ndarray) -> list[tuple[int, int, int]]:
    """Spans of both, by kind and start. A span of the field that touches a
    pattern's span is dropped, so the patterns' spans always stand."""
    found = pattern_spans(text)
    added = [
        span for span in field_spans(text, weights)
        if not any(start < span[2] and span[1] < end for _, start, end in found)
    ]
    return found + sorted(added)


def personal_data(text: Column | str, weights: np.ndarray) -> Column:
    """Array of structs ``kind``, ``start`` and ``end`` (code points, end
    exclusive), ordered by kind as in ``KINDS`` and then start. A null text has
    no spans."""

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for texts in batches:
            yield pa.array(
                [
                    [{"kind": KINDS[k], "start": start, "end": end} for k, start, end in find_spans(x.as_py() or "", weights)]
                    for x in texts
                ],
                pa.list_(kind),
            )

    return spans(text)
