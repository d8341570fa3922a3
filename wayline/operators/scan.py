"""Ordered scans (running sums, maxima, last values, row numbers) that scale.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task, so a key holding a third of the data stalls the job. These
operators scan in two levels instead:

1. rows are split into ordered buckets (a coarse, monotone function of the
   ordering, such as the hour of the event time) and scanned inside each
   ``(key, bucket)`` partition;
2. a small table of per-bucket totals is prefix-scanned per key and joined
   back as each bucket's starting offset.

The result equals a single ordered scan over the key as long as the bucket
never decreases along the order. Bucket width bounds the largest task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Default bucket widths at 100 TB scale: a global (unkeyed) scan puts one
#: second of rows in a task, a keyed scan one minute of one key's rows (a key
#: may hold a third of all rows). Narrower buckets grow only the small table
#: of per-bucket totals.
GLOBAL_BUCKET_SECONDS = 1
KEYED_BUCKET_SECONDS = 60

_BUCKET = "__scan_bucket"
_KEY = "__scan_key"


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Bucket number of a timestamp for buckets of ``seconds`` width."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000)).cast("bigint")


def _prepare(df: DataFrame, keys: Sequence[str], bucket: Column) -> tuple[DataFrame, list[str]]:
    if keys:
        return df.withColumn(_BUCKET, bucket), list(keys)
    return df.withColumn(_BUCKET, bucket).withColumn(_KEY, F.lit(0)), [_KEY]


def _finish(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    drop = [_BUCKET] + ([] if keys else [_KEY])
    return df.drop(*drop)


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    values: dict[str, Column],
    inclusive: bool = True,
) -> DataFrame:
    """Add, for each ``name -> expr`` in ``values``, the sum of ``expr`` over
    the rows of the same key up to this row in ``order`` (``inclusive``) or
    strictly before it. Nulls add nothing; an empty sum is 0."""
    df, k = _prepare(df, keys, bucket)
    end = Window.currentRow if inclusive else -1
    w_local = Window.partitionBy(*k, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    tmp = {name: f"__v_{name}" for name in values}
    out = df
    for name, expr in values.items():
        out = out.withColumn(tmp[name], expr)
    for name in values:
        out = out.withColumn(name, F.coalesce(F.sum(tmp[name]).over(w_local), F.lit(0)))
    totals = out.groupBy(*k, _BUCKET).agg(*[F.sum(tmp[n]).alias(f"__t_{n}") for n in values])
    w_prev = Window.partitionBy(*k).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *k, _BUCKET, *[F.coalesce(F.sum(f"__t_{n}").over(w_prev), F.lit(0)).alias(f"__o_{n}") for n in values]
    )
    out = out.join(offsets, [*k, _BUCKET], "left")
    for name in values:
        out = out.withColumn(name, F.col(name) + F.coalesce(F.col(f"__o_{name}"), F.lit(0)))
    out = out.drop(*tmp.values(), *[f"__o_{n}" for n in values])
    return _finish(out, keys)


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    value: Column,
    name: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``name`` = max of ``value`` over rows of the key up to this row
    (or strictly before it); null when there is none."""
    df, k = _prepare(df, keys, bucket)
    end = Window.currentRow if inclusive else -1
    w_local = Window.partitionBy(*k, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    out = df.withColumn("__v", value).withColumn("__local", F.max("__v").over(w_local))
    totals = out.groupBy(*k, _BUCKET).agg(F.max("__v").alias("__t"))
    w_prev = Window.partitionBy(*k).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*k, _BUCKET, F.max("__t").over(w_prev).alias("__o"))
    out = out.join(offsets, [*k, _BUCKET], "left")
    out = out.withColumn(name, F.greatest("__local", "__o")).drop("__v", "__local", "__o")
    return _finish(out, keys)


def running_last(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    value: Column,
    name: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``name`` = the last non-null ``value`` among rows of the key up to
    this row (or strictly before it) in ``order``; null when there is none.

    ``order`` may hold descending sort expressions (a reverse scan then
    finds the next value instead of the previous one; ``bucket`` must then
    decrease with time too). ``value`` may be a struct to carry several
    columns. Ties in ``order`` must be broken by the caller.
    """
    df, k = _prepare(df, keys, bucket)
    end = Window.currentRow if inclusive else -1
    spec = Window.partitionBy(*k, _BUCKET).orderBy(*order)
    w_local = spec.rowsBetween(Window.unboundedPreceding, end)
    w_all = spec.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = (
        df.withColumn("__v", value)
        .withColumn("__local", F.last("__v", ignorenulls=True).over(w_local))
        .withColumn("__blast", F.last("__v", ignorenulls=True).over(w_all))
    )
    totals = out.groupBy(*k, _BUCKET).agg(F.first("__blast", ignorenulls=True).alias("__t"))
    w_prev = Window.partitionBy(*k).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*k, _BUCKET, F.last("__t", ignorenulls=True).over(w_prev).alias("__o"))
    out = out.join(offsets, [*k, _BUCKET], "left")
    out = out.withColumn(name, F.coalesce("__local", "__o")).drop("__v", "__local", "__blast", "__o")
    return _finish(out, keys)


def row_sequence(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    name: str = "seq",
) -> DataFrame:
    """Number rows 1, 2, 3 ... per key in ``order`` (which must be total)."""
    return running_sum(df, keys, order, bucket, {name: F.lit(1).cast("bigint")}, inclusive=True)
