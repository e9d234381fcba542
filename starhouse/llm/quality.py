"""Quality rules: a table of thresholds compiled into one Spark projection.

Every rule is a row of ``RULES``: a measure of the text and the range in which
the measure must lie. ``measures`` computes the numbers a rule can name and
``verdict`` turns the table into one boolean expression, so adding or
tightening a rule changes data, not code. Only Spark's own functions run.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.llm.words import BLANKS, word_list

SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is was that it for on with as be by this are from or at an "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch "
    "de la le et les des en un une du dans que pour qui est sur pas par au il elle "
    "el los y las del se con una su al lo como más es no"
).split()


class Rule(NamedTuple):
    """``measure`` must lie between ``low`` and ``high``, both included."""

    measure: str
    low: float | None
    high: float | None


RULES = (
    Rule("mean_word_chars", 2.0, 15.0),
    Rule("symbols_per_word", None, 0.3),
    Rule("stop_word_share", 0.04, None),
    Rule("shouted_line_share", None, 0.5),
    Rule("duplicate_line_share", None, 0.5),
)


def measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and the measures of its text.

    A null text has no words. Other columns are left out, so their names
    cannot clash with the measures. ``n_repeat_words`` counts the words inside
    three-word windows that occur at least twice in the text; windows are
    sorted by a 64-bit hash, so the work per text is that of a sort.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    base = docs.select(
        F.col(id_column).alias("doc_id"),
        text.alias("text"),
        word_list(text).alias("words"),
        F.filter(
            F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != ""
        ).alias("lines"),
    )
    hashed = base.select(
        "*",
        F.size("words").cast("long").alias("n_words"),
        F.expr(
            """sort_array(if(size(words) < 3,
                 cast(array() as array<struct<h: bigint, at: int>>),
                 transform(sequence(0, size(words) - 3), i -> named_struct(
                   'h', xxhash64(get(words, i), get(words, i + 1), get(words, i + 2)),
                   'at', i))))"""
        ).alias("windows"),
    )
    repeated = hashed.select(
        "*",
        F.expr(
            """sort_array(transform(
                 filter(windows, (x, k) -> coalesce(x.h = get(windows, k - 1).h, false)
                                        or coalesce(x.h = get(windows, k + 1).h, false)),
                 x -> x.at))"""
        ).alias("repeats"),
    )
    counted = repeated.select(
        "doc_id",
        "n_words",
        F.length(F.translate("text", BLANKS, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(
            """aggregate(repeats, named_struct('total', 0L, 'until', 0),
                 (s, at) -> named_struct(
                   'total', s.total + at + 3 - greatest(at, s.until), 'until', at + 3),
                 s -> s.total)"""
        ).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(
            F.filter("lines", lambda line: (F.upper(line) == line) & (F.lower(line) != line))
        ).cast("long").alias("n_shouted_lines"),
        F.size(
            F.filter("words", lambda word: F.lower(F.rtrim(word, F.lit(".,;:!?"))).isin(STOP_WORDS))
        ).cast("long").alias("n_stop_words"),
    )
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return counted.select(
        "*",
        share("word_chars", "n_words").alias("mean_word_chars"),
        share("n_symbols", "n_words").alias("symbols_per_word"),
        share("n_stop_words", "n_words").alias("stop_word_share"),
        share("n_shouted_lines", "n_lines").alias("shouted_line_share"),
        share("n_dup_lines", "n_lines").alias("duplicate_line_share"),
    )


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """True where every rule holds."""
    kept = F.lit(True)
    for rule in rules:
        if rule.low is not None:
            kept = kept & (F.col(rule.measure) >= rule.low)
        if rule.high is not None:
            kept = kept & (F.col(rule.measure) <= rule.high)
    return kept


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measures of every document with ``base_failed`` and ``kept``.

    A text fails the base if it has under 50 words or more than half of them
    lie in repeated three-word windows; the other texts are kept if ``rules``
    hold.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measures(docs).withColumns(
        {"base_failed": failed, "kept": ~failed & verdict(rules)}
    )
