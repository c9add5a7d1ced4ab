"""Lenient parsing of raw text: anything unreadable becomes null, never an
error, so a bad line is judged by the cleaning rules instead of failing the
job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockaudit.functions.text import strip

# A signed decimal number with an optional exponent: 12, -3, 12.0, .5, 1e2.
_DECIMAL = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# ISO date and time to the second, and month-first M/D/YYYY H:MM.
_ISO_TS = "^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
_US_TS = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"

_LONG_LIMIT = 9.2e18


def number(c: Column) -> Column:
    """Decimal text to double; other text, NaN and infinities to null."""
    s = strip(c)
    d = F.when(s.rlike(_DECIMAL), s.try_cast("double"))
    # nullif, unlike a condition on d, doesn't parse the text a second time.
    return F.nullif(F.nullif(d, F.lit(float("inf"))), F.lit(float("-inf")))


def whole_number(c: Column) -> Column:
    """Text that denotes a whole number (``'12841.0'`` too) to bigint.

    The value comes from a decimal, which keeps every digit of long numbers;
    the double tells fractions too small for the decimal.
    """
    d, exact = number(c), strip(c).try_cast("decimal(38,10)")
    whole = (d == F.floor(d)) & (exact == F.floor(exact))
    return F.when(whole & (F.abs(d) < _LONG_LIMIT), exact.cast("bigint"))


def timestamp(c: Column, day_first: bool = False) -> Column:
    """ISO ``YYYY-MM-DD HH:MM:SS`` or slash ``M/D/YYYY H:MM`` text (``D/M/YYYY``
    when ``day_first``) to a zone-less timestamp. The text is rewritten to
    ISO and cast, so no session time zone is involved; impossible dates give
    null."""
    s = strip(c)
    month_group, day_group = (2, 1) if day_first else (1, 2)
    iso = F.regexp_replace(s, _US_TS, f"$3-${month_group}-${day_group} $4:$5:00")
    # The cast reads no text with a slash this early, so what isn't rewritten gives null.
    text = F.when(F.instr(s, "/").between(2, 3), iso).when(s.rlike(_ISO_TS), s)
    return text.try_cast("timestamp_ntz")
