"""Column expressions shared by every job: hash-derived uniforms, cents rounding, date keys, safe ratios,
de-duplication of exported facts and the aging-bucket label. All are built-in Spark expressions, so they stay
inside whole-stage code generation and never call Python per row."""

from revcycle.functions.core import (
    aging_bucket,
    at_most,
    bounded_broadcast,
    current_claims,
    date_to_key,
    key_to_date,
    literal_table,
    once_per_key,
    r2,
    ratio,
    round6,
    uniform,
    weighted_pick,
)

__all__ = [
    "aging_bucket",
    "at_most",
    "bounded_broadcast",
    "current_claims",
    "date_to_key",
    "key_to_date",
    "literal_table",
    "once_per_key",
    "r2",
    "ratio",
    "round6",
    "uniform",
    "weighted_pick",
]
