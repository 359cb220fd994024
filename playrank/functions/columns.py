"""Column expressions used across the library.

They are plain ``pyspark.sql.functions`` compositions, so they stay inside whole-stage codegen
and filters built from them push down to Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DayTimeIntervalType, DecimalType

# The two behaviour values of the interaction log.  Matching is exact: 'Play', ' play' and
# null are not play rows.
PLAY = "play"
PURCHASE = "purchase"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def behaviour_is(value: str, col: str = "behaviour") -> Column:
    """Exact, case- and space-sensitive behaviour predicate (null never matches)."""
    return _col(col) == F.lit(value)


def ln_one_plus(col="value") -> Column:
    """``ln(1 + x)`` as double: 0 gives 0, null or x <= -1 gives null."""
    return F.log(F.lit(1.0) + _col(col).cast("double"))


def cap_above(col, cap: float) -> Column:
    """The smaller of ``col`` and ``cap`` as double; null stays null (``least`` would not)."""
    c = _col(col).cast("double")
    return F.when(c > F.lit(float(cap)), F.lit(float(cap))).otherwise(c)


def split_bucket(user_col="user_id", item_col="game_name", seed: int = 42) -> Column:
    """Portable bucket 0..99 of a (user, item) pair.

    The integer of the first 8 hex digits of md5('<seed>|user|item'), a null id taken as empty
    text, modulo 100.  It depends only on the two ids, so repeated pairs always land on the same
    side and the split is stable under any repartitioning.
    """
    text = F.concat(F.lit(f"{seed}|"), F.coalesce(_col(user_col), F.lit("")), F.lit("|"),
                    F.coalesce(_col(item_col), F.lit("")))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return (h % 100).cast("int")


def split_label(user_col="user_id", item_col="game_name", seed: int = 42,
                train_pct: int = 80) -> Column:
    """'train' when the pair's bucket is below ``train_pct``, else 'test'."""
    return F.when(split_bucket(user_col, item_col, seed) < train_pct, F.lit("train")) \
        .otherwise(F.lit("test"))


def histogram_bin(x: Column, lo: Column, hi: Column, n: int) -> Column:
    """Equal-width bin of ``x`` over [lo, hi]: half-open bins, the last one closed.

    ``lo`` and ``hi`` must already be widened by 0.5 each way when they are equal.
    """
    raw = F.floor((x - lo) / (hi - lo) * F.lit(n))
    return F.least(raw, F.lit(n - 1)).cast("int")


def seconds_between(start, end) -> Column:
    """Seconds from ``start`` to ``end`` (``timestamp_ntz``) as double, on the wall-clock values.

    Subtracting the two gives a day-time interval without consulting the session time zone
    (``timestampdiff`` would shift a time inside a daylight-saving gap by an hour).
    """
    second = DayTimeIntervalType(DayTimeIntervalType.SECOND, DayTimeIntervalType.SECOND)
    return ((_col(end) - _col(start)).cast(second).cast(DecimalType(20, 6)).cast("double"))


def plus_minutes(ts, minutes) -> Column:
    """``ts`` plus a whole number of minutes, as wall-clock arithmetic."""
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(0), _col(minutes))
