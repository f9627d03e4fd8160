"""Column expressions shared by the operators.  All are built-in Spark SQL functions."""

from wattsweep.functions.expr import (
    bad_number,
    clamp,
    per_kwh,
    ratio_zero_safe,
    round_half_even,
    strict_date,
)

__all__ = ["bad_number", "clamp", "per_kwh", "ratio_zero_safe", "round_half_even", "strict_date"]
