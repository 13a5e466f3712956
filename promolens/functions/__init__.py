"""Column expressions and parameter helpers shared by the operators."""

from promolens.functions.dates import add_months, between_days, lit_date, month_bounds, month_text, shift_days, to_date
from promolens.functions.numeric import half_even, half_up, int_pct, pct, round_pct, scaled, truncate

__all__ = [
    "add_months",
    "between_days",
    "half_even",
    "half_up",
    "int_pct",
    "lit_date",
    "month_bounds",
    "month_text",
    "pct",
    "round_pct",
    "scaled",
    "shift_days",
    "to_date",
    "truncate",
]
