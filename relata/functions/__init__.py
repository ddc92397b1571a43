"""Column expressions whose meaning must be exact: text matching, decimal
averages and ratios, integer averages and calendar-year differences."""

from relata.functions.exact import (
    norm_text,
    status_is,
    is_active,
    full_name,
    round_div,
    exact_avg,
    int_avg,
    years_between,
    above_avg,
)

__all__ = [
    "norm_text",
    "status_is",
    "is_active",
    "full_name",
    "round_div",
    "exact_avg",
    "int_avg",
    "years_between",
    "above_avg",
]
