"""Column expressions shared by the operators."""

from ledgerlift.functions.expressions import (
    DAY_MICROS,
    elapsed_days,
    epoch_micros,
    ieee_div,
    is_type,
    nan_to_null,
    time_order,
)

__all__ = [
    "DAY_MICROS",
    "elapsed_days",
    "epoch_micros",
    "ieee_div",
    "is_type",
    "nan_to_null",
    "time_order",
]
