"""Scalar column expressions: parsing, formatting, dates and arithmetic.

Every function here returns a native ``Column`` expression, so it runs inside
whole-stage code generation; none evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent.
# Text such as "NaN", "Infinity" or "12d", which Spark's own cast accepts,
# does not count as a number here.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"

# The first /YYYY/MM/DD/ of a landed file path.
PATH_DATE_PATTERN = r"/([0-9]{4}/[0-9]{2}/[0-9]{2})/"

# Day/month/year with one- or two-digit day and month and a four-digit year.
DMY_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_double(c) -> Column:
    """Text → double; anything that is not a plain decimal number gives null."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), F.trim(c).try_cast("double"))


def parse_long(c) -> Column:
    """Text → bigint; only whole numbers parse, other text gives null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), F.trim(c).try_cast("bigint"))


def parse_int(c) -> Column:
    """Text → int; only whole numbers in range parse, other text gives null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), F.trim(c).try_cast("int"))


def parse_number(c, strip: str) -> Column:
    """Remove every character of ``strip`` from the text, then parse a double."""
    return parse_double(F.translate(_col(c), strip, ""))


def upper_case(c) -> Column:
    """Upper-case text with Unicode case mapping."""
    return F.upper(_col(c))


def text_length(c) -> Column:
    """Length in Unicode characters, not bytes."""
    return F.char_length(_col(c))


def shortest_decimal(c) -> Column:
    """A double written as the shortest decimal that reads back to the same
    number, always with a digit after the point (100 → ``100.0``)."""
    text = _col(c).cast("double").cast("string")
    # Spark prints large and tiny magnitudes as d.dddE±n; the point moves n places.
    part = lambda i: F.regexp_extract(text, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", i)
    digits, places = F.concat(part(2), F.regexp_replace(part(3), "0+$", "")), part(4).try_cast("int")
    whole = F.rpad(F.substring(digits, F.lit(1), places + 1), places + 1, F.lit("0"))
    rest = F.substring(digits, places + 2, F.length(digits))
    large = F.concat(part(1), whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    small = F.concat(part(1), F.lit("0."), F.repeat(F.lit("0"), -places - 1), digits)
    return F.when(~text.rlike("E"), text).when(places >= 0, large).otherwise(small)


def affix_label(c, prefix: str = "", suffix: str = "") -> Column:
    """Number → label such as ``$400.0`` or ``100.0 Mb``."""
    return F.concat(F.lit(prefix), shortest_decimal(c), F.lit(suffix))


def mask_text(c) -> Column:
    """Lower-case hexadecimal SHA-1 of the UTF-8 text; null stays null."""
    return F.sha1(_col(c).cast("binary"))


def count_vowels(c) -> Column:
    """Number of lower-case ASCII vowels; null text gives null."""
    c = _col(c)
    return F.when(c.isNotNull(), F.regexp_count(c, F.lit("[aeiou]")).cast("bigint"))


def parse_dmy(c) -> Column:
    """``d/M/yyyy`` text → date; impossible dates or other text give null."""
    c = _col(c)
    return F.when(c.rlike(DMY_PATTERN), F.try_to_date(c, "d/M/yyyy"))


def parse_compact_date(c) -> Column:
    """``yyyyMMdd`` text → date; invalid text gives null."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def normalize_time(c) -> Column:
    """``H:mm`` or ``HH:mm`` clock text → ``HH:mm:ss``; invalid text gives null."""
    c = _col(c)
    ok = c.rlike(r"^([01]?[0-9]|2[0-3]):[0-5][0-9]$")
    parts = F.split(c, ":")
    return F.when(ok, F.concat(F.lpad(parts.getItem(0), 2, "0"), F.lit(":"), parts.getItem(1), F.lit(":00")))


def monday_week(d) -> Column:
    """Week of the year counting weeks that start on Monday; days before the
    year's first Monday are week 0 (as ``%W`` in C's strftime)."""
    d = _col(d)
    return F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("int")


def calendar_parts(d) -> list[Column]:
    """Zero-padded year, month, Monday-based week and day text of a date."""
    d = _col(d)
    return [
        F.date_format(d, "yyyy").alias("year"),
        F.date_format(d, "MM").alias("month"),
        F.lpad(monday_week(d).cast("string"), 2, "0").alias("week"),
        F.date_format(d, "dd").alias("day"),
    ]


def year_of(d) -> Column:
    """Calendar year of a date as int."""
    return F.year(_col(d)).cast("int")


def years_since(d, as_of) -> Column:
    """Completed years from date ``d`` up to ``as_of``."""
    return F.timestamp_diff("YEAR", _col(d).cast("timestamp"), F.lit(as_of).cast("timestamp"))


def format_date(d, pattern: str) -> Column:
    """Date or timestamp → text in a ``date_format`` pattern."""
    return F.date_format(_col(d), pattern)


def date_from_path(path) -> Column:
    """The date of the first ``/YYYY/MM/DD/`` in a path; null when absent."""
    return F.try_to_date(F.regexp_extract(_col(path), PATH_DATE_PATTERN, 1), "yyyy/MM/dd")


def decade(c) -> Column:
    """Integer division by ten, times ten."""
    return (F.floor(_col(c) / 10) * 10).cast("int")


def popularity(avg, votes) -> Column:
    """``vote_average × log10(vote_count)``; null unless votes are positive."""
    avg, votes = _col(avg), _col(votes)
    return F.when((votes > 0) & avg.isNotNull(), avg * F.log10(votes.cast("double")))


def floor_mod(a, b) -> Column:
    """Modulo taking the divisor's sign: ``a - b × floor(a / b)``; null for 0."""
    a, b = _col(a), _col(b)
    return F.when(b != 0, a - b * F.floor(a / b))


def apply_operator(op, a, b) -> Column:
    """Apply an arithmetic operator code ``+ - * /`` (anything else is
    divisor-signed modulo). Division or modulo by zero gives null."""
    op, a, b = _col(op), _col(a), _col(b)
    return (
        F.when(op.isNull(), F.lit(None).cast("double"))
        .when(op == "+", a + b)
        .when(op == "-", a - b)
        .when(op == "*", a * b)
        .when(op == "/", F.when(b != 0, a / b))
        .otherwise(floor_mod(a, b))
    )


def top_n_mean(arr, n: int = 3, digits: int = 2) -> Column:
    """Sum of an array's ``n`` largest non-null values divided by ``n``
    (even when fewer exist), rounded half away from zero."""
    arr = _col(arr)
    best = F.slice(F.sort_array(F.filter(arr, lambda x: x.isNotNull()), asc=False), 1, n)
    total = F.aggregate(best, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return F.round(total / F.lit(float(n)), digits)


def nullify_token(c, token: str) -> Column:
    """A cell equal to ``token`` as a whole becomes null."""
    c = _col(c)
    return F.when(c != token, c)


def present(c) -> Column:
    """True for text that is neither null nor empty (no trimming)."""
    c = _col(c)
    return c.isNotNull() & (c != "")
