"""Point-in-time operators over (key, time) event histories.

Both operators answer, for each query row, a question about the points of the
same key that lie before the query time:

* ``asof_latest``: the greatest value among those points (a backward as-of
  join, e.g. a case's latest earlier restriction);
* ``count_before``: how many points there are (a rank query, used to count a
  seller's earlier cases in a time window).

A join on the key followed by a time filter is quadratic in the size of a key,
and one seller can hold a large share of all rows.  Instead both operators sweep
sorted rows in windows partitioned by *key and time bucket* (a calendar day by
default), so a hot key is spread over many tasks.  What lies in earlier buckets
comes from a carry table with one row per (key, bucket): points are first
aggregated per bucket (map-side, so skew collapses before the shuffle), and a
running aggregate over a key's buckets, whose number is bounded by the time span
divided by the bucket width, gives each query bucket its carry-in value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sort order of rows that share key, bucket and time: a strict query (<) sees no
# point of its own time, an inclusive query (<=) sees all of them.
_STRICT, _POINT, _INCLUSIVE = 0, 1, 2

BucketFn = Callable[[Column], Column]


def day_bucket(t: Column) -> Column:
    """Default time bucket: the calendar day."""
    return F.to_date(t)


def _sweep(queries: DataFrame, points: DataFrame, agg: str, bucket: BucketFn) -> DataFrame:
    """Shared sweep.

    ``queries`` has columns ``_q`` (struct identifying the query), ``_k``, ``_t`` and
    ``_o`` (``_STRICT`` or ``_INCLUSIVE``); ``points`` has ``_k``, ``_t`` and ``_v``.
    Returns ``_q`` and ``_r``, the max (``agg='max'``) or sum (``agg='sum'``) of
    ``_v`` over the points of the same key before the query time.
    """
    aggregate = {"max": F.max, "sum": F.sum}[agg]
    vtype = points.schema["_v"].dataType
    qtype = queries.schema["_q"].dataType

    pts = (points.where(F.col("_k").isNotNull() & F.col("_t").isNotNull())
           .withColumn("_b", bucket(F.col("_t"))))
    qs = (queries.where(F.col("_k").isNotNull() & F.col("_t").isNotNull())
          .withColumn("_b", bucket(F.col("_t"))))

    # Carry-in: the aggregate of every point in an earlier bucket of the same key.
    per_bucket = pts.groupBy("_k", "_b").agg(aggregate("_v").alias("_v"))
    query_buckets = qs.select("_k", "_b").distinct()
    over_buckets = (Window.partitionBy("_k").orderBy("_b", "_o")
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carry = (per_bucket.withColumn("_o", F.lit(1))
             .unionByName(query_buckets.withColumn("_v", F.lit(None).cast(vtype)).withColumn("_o", F.lit(0)))
             .withColumn("_c", aggregate("_v").over(over_buckets))
             .where(F.col("_o") == 0)
             .select("_k", "_b", F.col("_c").alias("_v")))

    # Sweep inside each (key, bucket): carry row first, then points and queries by time.
    null_q = F.lit(None).cast(qtype)
    rows = (carry.select("_k", "_b", F.lit(0).alias("_p"), F.lit(None).cast(qs.schema["_t"].dataType).alias("_t"),
                         F.lit(_POINT).alias("_o"), "_v", null_q.alias("_q"))
            .unionByName(pts.select("_k", "_b", F.lit(1).alias("_p"), "_t", F.lit(_POINT).alias("_o"),
                                    "_v", null_q.alias("_q")))
            .unionByName(qs.select("_k", "_b", F.lit(1).alias("_p"), "_t", "_o",
                                   F.lit(None).cast(vtype).alias("_v"), "_q")))
    inside = (Window.partitionBy("_k", "_b").orderBy("_p", "_t", "_o")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("_r", aggregate("_v").over(inside))
            .where(F.col("_q").isNotNull())
            .select("_q", "_r"))


def asof_latest(queries: DataFrame, points: DataFrame, *, query_key: Column, query_time: Column,
                point_key: Column, point_time: Column, value: Column, inclusive: bool = True,
                bucket: BucketFn = day_bucket) -> DataFrame:
    """Backward as-of lookup.

    For each row of ``queries``, the greatest ``value`` (any orderable column, usually
    a struct whose first field is the point time and whose later fields break ties)
    among ``points`` with the same key and a time at or before (``inclusive``) or
    strictly before the query time.  Returns the query columns plus ``_best``; rows
    with a NULL key or time, or without any candidate, get NULL.  No look-back limit.
    """
    cols = queries.columns
    q = queries.select(F.struct(*[F.col(c) for c in cols]).alias("_q"), query_key.alias("_k"),
                       query_time.alias("_t"), F.lit(_INCLUSIVE if inclusive else _STRICT).alias("_o"))
    p = points.select(point_key.alias("_k"), point_time.alias("_t"), value.alias("_v"))
    found = _sweep(q, p, "max", bucket)
    # Query rows that had a NULL key or time take no part in the sweep; add them back.
    missing = (q.where(F.col("_k").isNull() | F.col("_t").isNull())
               .select("_q", F.lit(None).cast(p.schema["_v"].dataType).alias("_r")))
    return found.unionByName(missing).select("_q.*", F.col("_r").alias("_best"))


def count_before(queries: DataFrame, points: DataFrame, *, query_key: Column, query_time: Column,
                 inclusive: Column, point_key: Column, point_time: Column,
                 bucket: BucketFn = day_bucket) -> DataFrame:
    """Rank query: for each query row, the number of ``points`` rows with the same key
    and a time strictly before the query time, or at or before it where ``inclusive``
    is true.  Every points row counts once, so pass distinct points.  Returns the query
    columns plus ``_rank`` (0 for a NULL key or time)."""
    cols = queries.columns
    q = queries.select(F.struct(*[F.col(c) for c in cols]).alias("_q"), query_key.alias("_k"),
                       query_time.alias("_t"),
                       F.when(inclusive, F.lit(_INCLUSIVE)).otherwise(F.lit(_STRICT)).alias("_o"))
    p = points.select(point_key.alias("_k"), point_time.alias("_t"), F.lit(1).cast("long").alias("_v"))
    found = _sweep(q, p, "sum", bucket)
    missing = q.where(F.col("_k").isNull() | F.col("_t").isNull()).select("_q", F.lit(0).cast("long").alias("_r"))
    return (found.unionByName(missing)
            .select("_q.*", F.coalesce(F.col("_r"), F.lit(0)).cast("long").alias("_rank")))
