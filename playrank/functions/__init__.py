"""Column expressions shared by the operators; all are JVM-side Spark SQL built-ins."""

from playrank.functions.columns import (
    PLAY,
    PURCHASE,
    behaviour_is,
    cap_above,
    histogram_bin,
    ln_one_plus,
    plus_minutes,
    seconds_between,
    split_bucket,
    split_label,
)

__all__ = [
    "PLAY",
    "PURCHASE",
    "behaviour_is",
    "cap_above",
    "histogram_bin",
    "ln_one_plus",
    "plus_minutes",
    "seconds_between",
    "split_bucket",
    "split_label",
]
