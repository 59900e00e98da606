"""Rank and previous-row operators that stay distributed when one key or one
value holds a large share of the rows.

Spark evaluates ``rank() OVER (ORDER BY v)`` in a single task and
``lag() OVER (PARTITION BY k ORDER BY t)`` in one task per key.  The versions
here give the same results but split the work:

* ``bucketed_rank`` cuts the value range into order-preserving magnitude
  buckets, counts rows per bucket (a small table), ranks inside each bucket
  and adds the count of rows in all buckets ahead.  Equal values always share
  a bucket, so ties are never split and the rank is exact.
* ``previous_in_order`` finds each row's predecessor within its key inside a
  coarse slice of the ordering column (a day, say), and takes the predecessor
  of a slice's first row from the last row of the key's previous non-empty
  slice (one row per key and slice).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import utc_hour


def magnitude_bucket(v: Column, per_decade: int = 16) -> Column:
    """An order-preserving bucket number: ``per_decade`` buckets per power of
    ten, mirrored for negative values, 0 for zero.  Needs no pass over the
    data, and heavy-tailed values such as market caps spread evenly."""
    offset = 400 * per_decade
    mag = F.floor(F.log10(F.abs(v)) * F.lit(per_decade)).cast("bigint") + F.lit(offset)
    return (F.when(v > 0, mag).when(v < 0, -mag).when(v == 0, F.lit(0).cast("bigint")))


def bucketed_rank(df: DataFrame, value: str, partition_by: list[str] | tuple[str, ...] = (),
                  descending: bool = True, alias: str = "rank",
                  per_decade: int = 16, bucket: Column | None = None) -> DataFrame:
    """Add ``alias`` = 1 + number of rows in the same partition with a strictly
    greater (``descending``) or smaller value.  Rows with a NULL value get NULL.

    Values are cut into magnitude buckets; the per-bucket row counts (a small
    table) give each bucket its offset, and rows are ranked within their
    bucket.  Bucket boundaries only affect balance, never the result.  A
    ``bucket`` expression that never decreases as the value grows (the day of
    a timestamp, say) can replace the magnitude buckets.
    """
    keys = list(partition_by)
    v = F.col(value)
    tagged = df.withColumn("_bucket", bucket if bucket is not None else magnitude_bucket(v, per_decade))
    counts = (tagged.where(v.isNotNull()).groupBy(*keys, "_bucket")
              .agg(F.count(F.lit(1)).alias("_n")))
    ahead = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    before = Window.partitionBy(*keys).orderBy(ahead).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    order = v.desc() if descending else v.asc()
    inner = F.rank().over(Window.partitionBy(*keys, "_bucket").orderBy(order))
    ranked = tagged.join(offsets, keys + ["_bucket"], "left")
    return (ranked.withColumn(alias, F.when(v.isNotNull(), (inner + F.col("_offset")).cast("int")))
            .drop("_bucket", "_offset"))


def previous_in_order(df: DataFrame, keys: list[str], order: str, carry: list[str],
                      slice_of: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for ``order`` and every ``carry`` column: the values
    of the row with the greatest smaller ``order`` within the same ``keys``
    (NULL for a key's first row).  ``order`` must be unique within a key.
    ``slice_of`` maps ``order`` to a coarse, order-preserving slice number."""
    fields = [order] + carry
    sliced = df.withColumn("_slice", slice_of)
    w = Window.partitionBy(*keys, "_slice").orderBy(order)
    inside = sliced.select("*", F.lag(F.struct(*fields)).over(w).alias("_prev"))
    last_of_slice = (sliced.groupBy(*keys, "_slice")
                     .agg(F.max_by(F.struct(*fields), F.col(order)).alias("_last")))
    prior = Window.partitionBy(*keys).orderBy("_slice")
    carried = last_of_slice.select(*keys, "_slice",
                                   F.lag("_last").over(prior).alias("_from_prior"))
    joined = inside.join(carried, keys + ["_slice"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_from_prior"))
    out = joined.select("*", *[prev.getField(f).alias(prefix + f) for f in fields])
    return out.drop("_slice", "_prev", "_from_prior")


def asof_backward(left: DataFrame, right: DataFrame, keys: list[str], left_time: str,
                  right_time: str, right_cols: list[str], slice_of=None,
                  alias: str = "match") -> DataFrame:
    """Attach to every ``left`` row the ``right`` row of the same ``keys`` with
    the greatest ``right_time`` at or before ``left_time`` (NULL if none), as a
    struct ``alias`` of ``right_time`` and ``right_cols``.  Among right rows
    sharing a time the struct order (``right_cols`` in turn) picks the greatest.

    Both sides are merged in time order rather than paired: within each key
    and slice of time (an hour unless ``slice_of`` says otherwise) the last right
    row is carried forward, and a slice's leading left rows take the last
    right row of the key's earlier slices from a table with one row per key
    and slice.  No left row is compared with more than that, however many
    rows one key holds.
    """
    slice_of = slice_of or utc_hour
    r = (right.groupBy(*keys, F.col(right_time).alias("_t"))
         .agg(F.max(F.struct(F.col(right_time).alias(right_time),
                             *[F.col(c) for c in right_cols])).alias("_r")))
    r_type = r.schema["_r"].dataType
    lefts = left.select(*keys, F.col(left_time).alias("_t"), F.lit(1).alias("_kind"),
                        F.struct(*[F.col(c) for c in left.columns]).alias("_l"),
                        F.lit(None).cast(r_type).alias("_r"))
    rights = r.select(*keys, "_t", F.lit(0).alias("_kind"),
                      F.lit(None).cast(lefts.schema["_l"].dataType).alias("_l"), "_r")
    events = lefts.unionByName(rights).withColumn("_slice", slice_of(F.col("_t")))
    running = Window.partitionBy(*keys, "_slice").orderBy("_t", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    tagged = events.withColumn("_in_slice", F.last("_r", ignorenulls=True).over(running))
    per_slice = events.groupBy(*keys, "_slice").agg(
        F.max_by("_r", F.when(F.col("_kind") == 0, F.col("_t"))).alias("_last"),
        F.max("_kind").alias("_has_left"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    prior = (per_slice.select(*keys, "_slice", "_has_left",
                              F.last("_last", ignorenulls=True).over(earlier).alias("_prior"))
             .where(F.col("_has_left") == 1).drop("_has_left"))
    found = tagged.where(F.col("_kind") == 1).join(prior, keys + ["_slice"], "left")
    return found.select("_l.*", F.coalesce("_in_slice", "_prior").alias(alias))


def asof_around(left: DataFrame, right: DataFrame, keys: list[str], left_time: str,
                right_time: str, right_cols: list[str], slice_of=None) -> DataFrame:
    """Like ``asof_backward`` but in one merge finds both neighbours of each
    left row's time: ``before``, the right row with the greatest time at or
    before it, and ``after``, the one with the least time at or after it.
    Right times must be unique within a key."""
    slice_of = slice_of or utc_hour
    r = right.select(*keys, F.col(right_time).alias("_t"),
                     F.struct(F.col(right_time).alias(right_time),
                              *[F.col(c) for c in right_cols]).alias("_r"))
    r_type = r.schema["_r"].dataType
    lefts = left.select(*keys, F.col(left_time).alias("_t"), F.lit(1).alias("_kind"),
                        F.struct(*[F.col(c) for c in left.columns]).alias("_l"),
                        F.lit(None).cast(r_type).alias("_r"))
    rights = r.select(*keys, "_t", F.lit(0).alias("_kind"),
                      F.lit(None).cast(lefts.schema["_l"].dataType).alias("_l"), "_r")
    events = lefts.unionByName(rights).withColumn("_slice", slice_of(F.col("_t")))
    # Both directions run from the start of their order: Spark computes a frame that
    # reaches to the end anew for every row, which takes the square of a slice's rows.
    part = Window.partitionBy(*keys, "_slice")
    upto, onward = (part.orderBy(t, "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
                    for t in (F.col("_t").asc(), F.col("_t").desc()))
    tagged = (events.withColumn("_b", F.last("_r", ignorenulls=True).over(upto))
              .withColumn("_a", F.last("_r", ignorenulls=True).over(onward)))
    right_t = F.when(F.col("_kind") == 0, F.col("_t"))
    per_slice = events.groupBy(*keys, "_slice").agg(
        F.max_by("_r", right_t).alias("_last"), F.min_by("_r", right_t).alias("_first"),
        F.max("_kind").alias("_has_left"))
    earlier, later = (Window.partitionBy(*keys).orderBy(s).rowsBetween(Window.unboundedPreceding, -1)
                      for s in (F.col("_slice").asc(), F.col("_slice").desc()))
    neighbours = (per_slice.select(
        *keys, "_slice", "_has_left",
        F.last("_last", ignorenulls=True).over(earlier).alias("_prior"),
        F.last("_first", ignorenulls=True).over(later).alias("_next"))
        .where(F.col("_has_left") == 1).drop("_has_left"))
    found = tagged.where(F.col("_kind") == 1).join(neighbours, keys + ["_slice"], "left")
    return found.select("_l.*", F.coalesce("_b", "_prior").alias("before"),
                        F.coalesce("_a", "_next").alias("after"))
