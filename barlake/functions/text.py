"""Column expressions for reading quote text: missing values, numbers, dates, tickers.

All helpers return plain ``Column`` expressions built from Spark's built-in
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts read as missing in CSV files, compared on the whole text, case
# and white space included (the usual CSV missing-value markers).
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# The characters str.strip() removes: ASCII white space, the file, group,
# record and unit separators, and Unicode space characters.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A decimal number: optional sign, digits with an optional fraction (or a
# fraction alone) and an optional exponent, with optional white space around.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# A calendar day, optionally with a wall-clock time, with optional white space around.
DATE_PATTERN = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\s*$"

_MAX_DOUBLE = 1.7976931348623157e308

MAX_TICKER_LENGTH = 10

_LONG_LIMIT = 9.223372036854775808e18  # 2**63 as a double


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, tabs and Unicode spaces included."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def normalize_ticker(c: Column) -> Column:
    """Strip white space and upper-case; empty becomes null."""
    t = F.upper(strip_ws(c))
    return F.when(F.length(t) > 0, t)


def is_missing_text(c: Column) -> Column:
    """True when a CSV cell is null or one of the missing-value tokens."""
    return c.isNull() | c.isin(*MISSING_TOKENS)


def number_value(c: Column) -> Column:
    """Double from decimal text, infinite beyond the range of doubles; null when the text is not a number.

    The pattern rules out Spark's extra spellings ('1d', 'Infinity'); the
    cast itself ignores the surrounding white space.
    """
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def finite(d: Column) -> Column:
    """``d``, or null when it is infinite."""
    return F.when(F.abs(d) <= F.lit(_MAX_DOUBLE), d)


def parse_number(c: Column) -> Column:
    """Finite double from decimal text, or null when the text is not a number."""
    return finite(number_value(c))


def truncate_to_long(d: Column) -> Column:
    """Truncate a double toward zero; null when it does not fit a BIGINT."""
    fits = (d >= F.lit(-_LONG_LIMIT)) & (d < F.lit(_LONG_LIMIT))
    return F.when(fits, d.try_cast("long"))


def parse_quote_date(c: Column) -> Column:
    """Wall-clock TIMESTAMP_NTZ from 'yyyy-MM-dd' or 'yyyy-MM-dd HH:mm:ss'.

    Impossible dates and times (2014-02-30, 24:00:00) give null; the session
    time zone plays no part.
    """
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("timestamp_ntz"))


def json_number_text(c: Column) -> Column:
    """Rewrite a JSON number rendered by Spark in its literal, plain form.

    Spark re-renders parsed JSON floats with Java's ``Double.toString``,
    which switches to exponent form from 1e7 and below 1e-3, and quotes
    non-finite values.  Envelopes are written with the shortest plain form
    between 1e-4 and 1e16, so those values are turned back into it.
    """
    magnitude = F.abs(c.try_cast("double"))
    plain = F.regexp_replace(
        F.regexp_replace(c.try_cast("decimal(38,18)").cast("string"), r"0+$", ""),
        r"\.$",
        ".0",
    )
    return (
        F.when(F.startswith(c, F.lit('"')), F.regexp_replace(c, '"', ""))
        .when(
            F.contains(c, F.lit("E")) & (magnitude >= F.lit(1e-4)) & (magnitude < F.lit(1e16)),
            plain,
        )
        .otherwise(c)
    )


def split_ticker_argument(text: str | None) -> list[str] | None:
    """Split a comma-separated ticker argument into normalised tickers.

    ``' abc, ,Def'`` gives ``['ABC', 'DEF']``; ``None`` means all tickers.
    """
    if text is None:
        return None
    parts = text.split(",") if isinstance(text, str) else list(text)
    out = []
    for p in parts:
        t = p.strip().upper()
        if t:
            out.append(t)
    return out


def normalize_ticker_list(tickers) -> list[str] | None:
    """Normalise a list (or comma-separated text) of tickers; blanks dropped."""
    if tickers is None:
        return None
    if isinstance(tickers, str):
        return split_ticker_argument(tickers)
    out = []
    for t in tickers:
        out.extend(split_ticker_argument(t) or [])
    return out
