"""Ordered scans over per-vessel histories that stay balanced when one id is hot.

Crossing detection needs, for every report, values from the report before it in the
vessel's history at a gate. A plain window partitioned by ``(gate, mmsi)`` sends a
whole history to one task, and a shared default id can hold a large share of all rows.

Here each history is cut into time buckets: an hour by default, and busy hours of a
key are cut into finer slices so that no bucket holds more than a bounded number of
rows. Windows run per ``(keys, bucket)``, so a hot id spreads over many tasks. The
values that cross a bucket boundary come from one summary row per bucket (its last
row, or its totals), carried forward by a second, much smaller window over the
buckets of each key, and joined back. The result is exactly what a single window
over the whole history would give.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateflow.operators.gates import MAX_BROADCAST_ROWS

# Width of the history buckets, in seconds.
DEFAULT_BUCKET_SECONDS = 3600
# Most rows of one key in one bucket before that bucket is cut into finer time slices.
DEFAULT_MAX_BUCKET_ROWS = 1_000_000

_BUCKET = "_seq_bucket"


def _with_buckets(df: DataFrame, keys: list[str], time_col: str, bucket_seconds: int,
                  max_bucket_rows: int | None, reverse: bool) -> DataFrame:
    """``df`` with the bucket index of every row, ascending along each key's history.

    A bucket is ``bucket_seconds`` wide. When one key has more than ``max_bucket_rows``
    rows in a bucket (a default id shared by many transponders, say), that bucket is cut
    into as many equal time slices as needed, so a hot id spreads over more tasks. The
    busy buckets are found with a map-side counted aggregate; there is at most one per
    ``max_bucket_rows`` input rows, so the table is broadcast when a bounded fetch shows
    it small, and joined by shuffle otherwise. Slices follow time, so the order of each
    history is unchanged. A history with a null key stays in one bucket: the carry join
    matches keys by equality, which never holds for null.
    """
    seconds = F.unix_seconds(F.col(time_col))
    any_null_key = F.lit(False)
    for k in keys:
        any_null_key = any_null_key | F.col(k).isNull()
    d = df.withColumn("_seq_coarse", F.floor(seconds / F.lit(int(bucket_seconds))))
    offset = seconds - F.col("_seq_coarse") * F.lit(int(bucket_seconds))
    slice_index = F.lit(0).cast("long")
    if max_bucket_rows is not None:
        busy = (
            d.where(~any_null_key).groupBy(*keys, "_seq_coarse")
            .agg(F.count(F.lit(1)).alias("_seq_n"))
            .where(F.col("_seq_n") > F.lit(int(max_bucket_rows)))
            .select(*keys, "_seq_coarse",
                    F.least(F.ceil(F.col("_seq_n") / F.lit(int(max_bucket_rows))),
                            F.lit(int(bucket_seconds))).cast("long").alias("_seq_slices"))
        )
        fetched = busy.limit(MAX_BROADCAST_ROWS + 1).collect()
        if fetched:
            if len(fetched) <= MAX_BROADCAST_ROWS:
                busy = F.broadcast(df.sparkSession.createDataFrame(fetched, busy.schema))
            d = d.join(busy, [*keys, "_seq_coarse"], "left")
            slice_index = F.coalesce(
                F.floor(offset * F.col("_seq_slices") / F.lit(int(bucket_seconds))),
                F.lit(0).cast("long"))
    bucket = F.col("_seq_coarse") * F.lit(int(bucket_seconds)) + slice_index
    if reverse:
        bucket = -bucket
    bucket = F.when(any_null_key, F.lit(0).cast("long")).otherwise(bucket)
    return d.withColumn(_BUCKET, bucket.cast("long")).select(*df.columns, _BUCKET)


def _order_exprs(order: Sequence[str], reverse: bool) -> list[Column]:
    if reverse:
        return [F.col(c).desc_nulls_last() for c in order]
    return [F.col(c).asc_nulls_first() for c in order]


def scan_sequences(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    time_col: str = "observed_at",
    previous: Mapping[str, Column] | None = None,
    last_before: Mapping[str, Column] | None = None,
    running_sum: Mapping[str, Column] | None = None,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    has_previous: str | None = None,
    reverse: bool = False,
    max_bucket_rows: int | None = DEFAULT_MAX_BUCKET_ROWS,
) -> DataFrame:
    """Add ordered-history columns to every row of ``df``.

    * ``previous``: name → expression evaluated on the row before (null for the first
      row of a history). Expressions must be functions of ``keys`` and ``order`` so that
      rows tied in the order give the same value.
    * ``last_before``: name → the last non-null value of the expression on earlier rows.
    * ``running_sum``: name → sum of the expression over earlier rows and this one
      (nulls count as 0).
    * ``has_previous``: optional name of a boolean column, true when a row before exists.

    ``order`` names the ordering columns, ascending with nulls first; with
    ``reverse`` the history runs backwards (descending, nulls last), so ``previous``
    gives the next row. ``time_col`` must be the first ordering column and never null.

    ``max_bucket_rows`` bounds the rows of one key in one bucket: busier buckets are cut
    into equal time slices (down to one second). ``None`` keeps plain time buckets.
    """
    previous = dict(previous or {})
    last_before = dict(last_before or {})
    running_sum = dict(running_sum or {})
    keys = list(keys)
    base_cols = list(df.columns)

    with_bucket = _with_buckets(df, keys, time_col, bucket_seconds, max_bucket_rows, reverse)
    d = with_bucket
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*_order_exprs(order, reverse))
    w_before = w.rowsBetween(Window.unboundedPreceding, -1)
    w_upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    # Per-bucket summaries come from a partial aggregate over the unsorted rows, so
    # only one row per bucket and task crosses the network for them.
    # The last row in the history order is the greatest order key (or the smallest
    # when reversed), under Spark's ascending, nulls-first struct ordering.
    order_key = F.struct(*[F.col(c) for c in order])
    pick_by = F.min_by if reverse else F.max_by
    pick = F.min if reverse else F.max
    tail_cols: list[Column] = []
    if previous or has_previous:
        carry = F.struct(F.lit(True).alias("_exists"),
                         *[e.alias(n) for n, e in previous.items()])
        d = d.withColumn("_seq_prev", F.lag(carry).over(w))
        tail_cols.append(pick_by(carry, order_key).alias("_t_prev"))
    for n, e in last_before.items():
        d = d.withColumn(f"_seq_lb_{n}", F.last(e, ignorenulls=True).over(w_before))
        tail_cols.append(
            pick(F.when(e.isNotNull(), F.struct(order_key.alias("o"), e.alias("v"))))["v"]
            .alias(f"_t_lb_{n}")
        )
    for n, e in running_sum.items():
        d = d.withColumn(f"_seq_rs_{n}", F.sum(F.coalesce(e, F.lit(0))).over(w_upto))
        tail_cols.append(F.sum(F.coalesce(e, F.lit(0))).alias(f"_t_rs_{n}"))

    bucketed = with_bucket
    tails = bucketed.groupBy(*keys, _BUCKET).agg(*tail_cols)
    wb = Window.partitionBy(*keys).orderBy(_BUCKET)
    wb_before = wb.rowsBetween(Window.unboundedPreceding, -1)
    carried: list[Column] = []
    if previous or has_previous:
        carried.append(F.lag("_t_prev").over(wb).alias("_c_prev"))
    for n in last_before:
        carried.append(F.last(f"_t_lb_{n}", ignorenulls=True).over(wb_before).alias(f"_c_lb_{n}"))
    for n in running_sum:
        carried.append(
            F.coalesce(F.sum(f"_t_rs_{n}").over(wb_before), F.lit(0)).alias(f"_c_rs_{n}")
        )
    carry_in = tails.select(*keys, _BUCKET, *carried)

    out = d.join(carry_in, on=[*keys, _BUCKET], how="left")
    results: list[Column] = []
    if previous or has_previous:
        prev = F.coalesce(F.col("_seq_prev"), F.col("_c_prev"))
        for n in previous:
            results.append(prev[n].alias(n))
        if has_previous:
            results.append(prev["_exists"].isNotNull().alias(has_previous))
    for n in last_before:
        results.append(F.coalesce(F.col(f"_seq_lb_{n}"), F.col(f"_c_lb_{n}")).alias(n))
    for n in running_sum:
        results.append((F.col(f"_seq_rs_{n}") + F.coalesce(F.col(f"_c_rs_{n}"), F.lit(0)))
                       .alias(n))
    return out.select(*base_cols, *results)
