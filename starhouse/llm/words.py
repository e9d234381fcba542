"""Words as every text operator here counts them: runs of characters other
than the six ASCII blanks (space, tab, line feed, vertical tab, form feed,
carriage return). ``bytes.split()`` cuts UTF-8 text in the same places."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
_BLANK_RUN = r"[\x20\x09-\x0D]+"
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def word_list(text: Column | str) -> Column:
    """The words of a text in order; no words for null."""
    return F.filter(
        F.split(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), _BLANK_RUN),
        lambda word: word != "",
    )
