"""Exact column expressions.

Spark's ``avg`` of a decimal is computed to six places and then rounded again
by ``round``, which can move a value that sits just below a half cent. Here an
average or ratio is rounded once, half away from zero, from the exact sum and
count, in integer decimal arithmetic that stays inside whole-stage codegen.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm_text(c: Column | str) -> Column:
    """Comparison form of a text value: trailing spaces removed, lower-cased."""
    return F.lower(F.rtrim(F.col(c) if isinstance(c, str) else c))


def status_is(c: Column | str, word: str) -> Column:
    """True when the status equals ``word`` ignoring case and trailing spaces."""
    return norm_text(c) == F.lit(word)


def is_active(c: Column | str = "status") -> Column:
    return status_is(c, "active")


def full_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """First name, a space and last name; NULL when either part is NULL."""
    return F.concat(F.col(first) if isinstance(first, str) else first, F.lit(" "),
                    F.col(last) if isinstance(last, str) else last)


def round_div(num: Column, den: Column, scale: int, out_type: str) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly.

    NULL when either side is NULL or ``den`` is 0.
    """
    factor = F.lit(2 * 10**scale)
    # floor((2|n| 10^s + |d|) / 2|d|) is |n/d| rounded half up; `div` is exact.
    whole = F.call_function("div", F.abs(num) * factor + F.abs(den), F.abs(den) * F.lit(2))
    signed = F.when((num < 0) != (den < 0), -whole).otherwise(whole)
    step = F.lit(Decimal(1).scaleb(-scale))
    value = (signed.cast("decimal(38,0)") * step).cast(out_type)
    return F.when(den != 0, value)


def exact_avg(sum_col: Column, count_col: Column, out_type: str = "decimal(14,2)") -> Column:
    """Average from a decimal sum and a count, rounded once to 2 places."""
    return round_div(sum_col, count_col, 2, out_type)


def above_avg(x: Column, sum_col: Column, count_col: Column) -> Column:
    """``x`` strictly above ``sum / count``, compared without division."""
    return x * count_col > sum_col


def int_avg(sum_col: Column, count_col: Column) -> Column:
    """Integer average: the sum divided by the count, truncated toward zero."""
    return F.when(count_col > 0, F.call_function("div", sum_col, count_col).cast("int"))


def years_between(as_of: str, d: Column | str) -> Column:
    """Calendar years from ``d`` to ``as_of``: the difference of the year numbers."""
    c = F.col(d) if isinstance(d, str) else d
    return (F.year(F.lit(as_of).cast("date")) - F.year(c)).cast("int")
