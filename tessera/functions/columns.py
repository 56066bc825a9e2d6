"""Small column expressions reused across jobs.

Everything here composes built-in Spark functions, so expressions stay inside
whole-stage code generation; nothing here is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400.0


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: str | Column, den: str | Column) -> Column:
    """Division that yields NULL (not an error) for a zero or NULL denominator."""
    return F.try_divide(col_(num), col_(den))


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Elapsed time from ``start`` to ``end`` in days (seconds / 86400), as a double."""
    micros = F.unix_micros(col_(end).cast("timestamp")) - F.unix_micros(col_(start).cast("timestamp"))
    return micros.cast("double") / (SECONDS_PER_DAY * 1e6)


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Whole days of ``end - start``, truncated toward zero (the interval's day field)."""
    micros = F.unix_micros(col_(end).cast("timestamp")) - F.unix_micros(col_(start).cast("timestamp"))
    return (micros / F.lit(86400 * 1_000_000)).cast("long")


def parse_day(text: str | Column, pattern: str = "dd-MM-yyyy") -> Column:
    """Strict date parse: impossible dates such as 31-02-2019 give NULL."""
    return F.try_to_date(col_(text), pattern)


def fold_letters(text: str | Column) -> Column:
    """Fold the two accented capitals the quote site uses: Ó to O and Ł to L."""
    return F.translate(col_(text), "ÓŁ", "OL")


def strip_tags(text: str | Column) -> Column:
    return F.regexp_replace(col_(text), r"<[^>]*>", "")


def collapse_spaces(text: str | Column) -> Column:
    return F.trim(F.regexp_replace(col_(text), r"\s+", " "))


def unit_uniform(seed: int, *parts: str | Column) -> Column:
    """A reproducible uniform draw in [0, 1) from a hash of ``seed`` and row identity.

    Unlike ``rand(seed)`` the value does not depend on partitioning, so a recomputed
    task after an executor loss draws the same numbers. 52 bits of an MD5 digest are
    used, which is exact in a double.
    """
    key = F.concat_ws(":", F.lit(str(seed)), *[col_(p).cast("string") for p in parts])
    hex13 = F.substring(F.md5(key), 1, 13)
    return F.conv(hex13, 16, 10).cast("double") / F.lit(float(2 ** 52))


def normal_draw(seed: int, *parts: str | Column) -> Column:
    """Standard normal draw by the Box-Muller transform of two hashed uniforms."""
    u1 = unit_uniform(seed, F.lit("a"), *parts)
    u2 = unit_uniform(seed, F.lit("b"), *parts)
    return F.sqrt(-2.0 * F.log(1.0 - u1)) * F.cos(2.0 * 3.141592653589793 * u2)


def share_of(count: str | Column, fraction: float, up: bool = False) -> Column:
    """``floor`` (or ``ceil``) of ``fraction * count`` in exact decimal arithmetic: in
    doubles 0.7 * 2730 is 1910.99..., which would floor to one row too few."""
    exact = col_(count).cast("decimal(20,0)") * F.lit(repr(float(fraction))).cast("decimal(20,12)")
    return (F.ceil(exact) if up else F.floor(exact)).cast("long")
