"""Text normalization with the semantics of Python string methods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: every code point for which
# str.isspace() is true (tab, line feed, vertical tab, form feed, carriage
# return, the separators U+001C-U+001F, space, NEL, no-break space, ogham
# space, U+2000-U+200A, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space).
WHITESPACE = "".join(chr(c) for c in (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))

# Letters, with or without case; a word starts after any other character.
_LETTER = "\\p{L}"
# A private-use character marks word breaks inserted for initcap; the break
# is a marker followed by a space, removed again afterwards.
_BREAK = " "

MISSING_TEXT = "nan"


def text_or_missing(c: Column) -> Column:
    """Missing text reads as the literal ``'nan'`` so it stays a value."""
    return F.coalesce(c, F.lit(MISSING_TEXT))


def strip(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.btrim(c, F.lit(WHITESPACE))


def title_case(c: Column) -> Column:
    """Upper-case the first letter of each run of letters and lower-case
    the rest of the run: ``CHILD'S T-LIGHT`` becomes ``Child'S T-Light``.

    ``initcap`` starts words only after a space, so a break is inserted
    after every other character that precedes a letter, and removed
    once ``initcap`` has run. Text without such a character needs no break.
    """
    marked = F.regexp_replace(c, f"([^ {_LETTER}])(?={_LETTER})", f"$1{_BREAK}")
    text = F.when(c.rlike(f"[^ {_LETTER}]{_LETTER}"), marked).otherwise(c)
    return F.replace(F.initcap(text), F.lit(_BREAK), F.lit(""))


def normalized(c: Column) -> Column:
    """Missing text to ``'nan'``, then stripped."""
    return strip(text_or_missing(c))
