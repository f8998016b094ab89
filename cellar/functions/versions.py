"""Version (timestamp) predicates.

A scan sees versions in ``[lo, hi)``. The default range is ``[0, 2**63 - 1)``:
negative timestamps and the largest long are never visible to a scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_TS = 0
MAX_TS = 2**63 - 1


def in_time_range(ts: Column | str = "ts", lo: int = MIN_TS, hi: int = MAX_TS) -> Column:
    """``lo <= ts < hi``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def newest(ts: str = "ts", value: str = "value") -> Column:
    """Aggregate picking the newest version as ``struct(ts, value)``.

    Struct order compares ``ts`` first and then ``value`` as unsigned bytes,
    so tied timestamps resolve to the greater value. Every job that resolves
    versions uses this one rule.
    """
    return F.max(F.struct(F.col(ts).alias("ts"), F.col(value).alias("value")))
