"""The three joins that build a case's context.

* ``latest_restriction_asof``: the seller's latest in-scope restriction at or
  before the case opened (backward as-of join);
* ``prior_contact_count``: the seller's distinct cases strictly between that
  restriction and this case (interval count over the whole case history);
* ``case_complaint_bridge``: the regulator complaints reached through the case's
  links (two left equi-joins).

None of them joins a seller's rows to each other; the time conditions are
answered by the bucketed sweeps of ``caselens.operators.temporal``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselens.functions.columns import first_external_id, strict_long
from caselens.operators.temporal import BucketFn, asof_latest, count_before, day_bucket
from caselens.sources.sinks import stage_table

RESTRICTION_COLUMNS: tuple[str, ...] = (
    "restriction_key", "restricted_at", "infraction_type", "rule_name", "risk_level",
    "detection_type", "restriction_reason",
)

_BLOCK_BITS = 40  # blocks of up to 2^40 pairs: more than a seller can have


def representative_case_rows(cohort_rows: DataFrame, restrictions: DataFrame | None = None,
                             bucket: BucketFn = day_bucket) -> DataFrame:
    """One row per case_id.

    Repeated case ids are re-extractions of the same case.  The row that reaches the
    seller's latest in-scope restriction is kept; if several do, or none, the one
    with the latest ``updated_at`` (remaining ties broken by the other columns, so the
    choice is deterministic).  Rows of a case can only reach different restrictions
    when they differ in seller or creation time, so only those few cases look theirs
    up; without ``restrictions`` the latest ``updated_at`` decides for all.

    Written as a max over a struct, an aggregate with a map-side partial step, so
    even a case id repeated millions of times costs one row per task before the shuffle.
    """
    others = [c for c in cohort_rows.columns if c not in ("case_id", "updated_at")]
    newest = F.struct("updated_at", *others)
    picked = cohort_rows.groupBy("case_id").agg(F.max(newest).alias("_row"))
    chosen = None if restrictions is None else _rows_by_restriction(cohort_rows, restrictions, newest, bucket)
    if chosen is not None:
        picked = picked.join(chosen.select("case_id"), "case_id", "left_anti").unionByName(chosen)
    return picked.select("case_id", *[F.col(f"_row.{c}").alias(c) for c in cohort_rows.columns if c != "case_id"])


def _rows_by_restriction(cohort_rows: DataFrame, restrictions: DataFrame, newest: Column, bucket: BucketFn) -> DataFrame | None:
    """(case_id, _row) of the cases whose rows differ in seller or creation time; None if there are none.

    They are few, and every later step reads the case rows: their rows and the choice are stored, so that no branch repeats the search.
    """
    origin = F.struct("customer_id", "created_at")
    differing = (cohort_rows.groupBy("case_id").agg(F.min(origin).alias("_from"), F.max(origin).alias("_to"))
                 .where(~F.col("_from").eqNullSafe(F.col("_to"))).select("case_id"))
    rows = stage_table(cohort_rows.join(differing, "case_id", "left_semi").distinct(), "differing_case_rows")
    if rows.isEmpty():
        return None
    seller = strict_long(F.col("customer_id"), "customer_id")
    own = restrictions.join(rows.select(seller.alias("user_id")).distinct(), "user_id", "left_semi")
    found = asof_latest(rows, own, query_key=seller, query_time=F.col("created_at"), point_key=F.col("user_id"),
                        point_time=F.col("restricted_at"), value=F.struct("restricted_at", "restriction_key"), bucket=bucket)
    best = found.groupBy("case_id").agg(F.max(F.struct(F.col("_best"), newest.alias("_row"))).alias("_r"))
    return stage_table(best.select("case_id", "_r._row"), "chosen_case_rows")


def latest_restriction_asof(cohort_rows: DataFrame, restrictions: DataFrame,
                            bucket: BucketFn = day_bucket) -> DataFrame:
    """One row per distinct case_id with the restriction columns of the seller's latest
    restriction at or before ``created_at`` (NULL when there is none).

    ``restrictions`` must already be limited to the in-scope infraction types, so a
    newer out-of-scope restriction never hides an older in-scope one.  The seller id
    is read strictly as an integer; junk stops the job.  When a case id's rows differ
    in ``created_at``, the latest candidate over all of them wins.
    """
    # Struct order decides the winner: latest restricted_at, then the larger restriction_key.
    cols = ["restricted_at", "restriction_key"] + [c for c in RESTRICTION_COLUMNS[2:] if c in restrictions.columns]
    queries = cohort_rows.select("case_id", "customer_id", "created_at").distinct()
    found = asof_latest(
        queries, restrictions,
        query_key=strict_long(F.col("customer_id"), "customer_id"), query_time=F.col("created_at"),
        point_key=F.col("user_id"), point_time=F.col("restricted_at"),
        value=F.struct(*[F.col(c) for c in cols]), inclusive=True, bucket=bucket)
    per_case = found.groupBy("case_id").agg(F.max("_best").alias("_r"))
    return per_case.select("case_id", *[F.col(f"_r.{c}").alias(c) for c in RESTRICTION_COLUMNS if c in cols])


def pairs_inside(windows: DataFrame, pairs: DataFrame, bucket: BucketFn = day_bucket) -> DataFrame:
    """(case_id, _pairs): how many ``pairs`` (customer_id, _a, _b; _a < _b) of the seller lie strictly inside each window.

    ``windows`` has ``case_id``, ``customer_id``, ``restricted_at`` (L) and ``created_at`` (U).  The number inside is that of the
    pairs with b < U less those among them with a <= L.  For the latter, the pairs of a seller are numbered by a, so that a <= L
    means a number below some r.  The range 0 to r is cut at the set bits of r into at most log2(r) blocks of 1, 2, 4, ... numbers;
    every pair lies in one block of each size.  What is left is to count, within a (seller, block), the
    pairs with b < U: the same rank query as for single points.  No windows and pairs of a seller are joined.
    """
    def rank(queries: DataFrame, time: str, inclusive: bool, points: DataFrame, point: str, *keys: str) -> DataFrame:
        key, own = F.struct(*keys), "_rank"
        return count_before(queries, points, query_key=key, query_time=F.col(time), inclusive=F.lit(inclusive),
                            point_key=key, point_time=F.col(point), bucket=bucket).withColumnRenamed(own, f"_{point.strip('_')}_rank")

    asked = (windows.join(pairs.select("customer_id").distinct(), "customer_id", "left_semi")
             .select("case_id", "customer_id", "restricted_at", "created_at"))
    ends = rank(asked, "created_at", False, pairs, "_b", "customer_id").where("_b_rank > 0")
    started = rank(ends, "restricted_at", True, pairs, "_a", "customer_id")

    numbered = rank(pairs, "_a", False, pairs.withColumnRenamed("_a", "_n"), "_n", "customer_id")
    bits = F.explode(F.sequence(F.lit(0), F.lit(_BLOCK_BITS))).alias("_bit")
    blocks = (numbered.select("customer_id", "_b", "_n_rank", bits)
              .select("customer_id", "_b", "_bit", F.expr("shiftright(_n_rank, _bit)").alias("_block")).where("_block % 2 = 0"))
    cuts = (started.select("case_id", "customer_id", "created_at", "_a_rank", bits)
            .select("case_id", "customer_id", "created_at", "_bit", (F.expr("shiftright(_a_rank, _bit)") - 1).alias("_block"))
            .where("_block >= 0 AND _block % 2 = 0"))
    early = rank(cuts, "created_at", False, blocks, "_b", "customer_id", "_bit", "_block").select("case_id", (-F.col("_b_rank")).alias("_n"))
    return (started.select("case_id", F.col("_b_rank").alias("_n")).unionByName(early)
            .groupBy("case_id").agg(F.sum("_n").alias("_pairs")))


def prior_contact_count(cases_with_bounds: DataFrame, history: DataFrame, bucket: BucketFn = day_bucket,
                        stage: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Distinct earlier cases of the same seller since the restriction.

    ``cases_with_bounds`` has one row per case: ``case_id``, ``customer_id``,
    ``created_at`` (upper bound) and ``restricted_at`` (lower bound).  ``history`` is
    the whole cases table.  The count is the number of distinct history case ids of
    the same seller (exact text match) with a ``created_at`` strictly inside the two
    bounds; no restriction, or a NULL seller, gives 0.

    Exact distinct counting without pairing a seller's rows: with the distinct
    (seller, case id, time) points of the history,

        distinct ids in (L, U) = points in (L, U) - consecutive same-id pairs inside (L, U)

    because an id with m points inside the window has m - 1 consecutive pairs there.
    Points in the window are two rank queries of the bucketed sweep.  Pairs only
    exist for case ids recorded with several creation times, a data defect; ``pairs_inside`` counts them.
    Its steps read the pairs several times; ``stage`` stores them first, and without any pair the steps are left out.
    """
    bounds = cases_with_bounds.select("case_id", "customer_id", "created_at", "restricted_at")
    valid = bounds.where(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull()
                         & F.col("restricted_at").isNotNull() & (F.col("restricted_at") < F.col("created_at")))

    points = (history.select("customer_id", "case_id", "created_at")
              .where(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull()
                     & F.col("case_id").isNotNull())
              .distinct())

    # Two rank queries per case, made from one read of the bounds.
    bound_pair = F.array(F.struct(F.col("created_at").alias("_x"), F.lit(False).alias("_inc")),
                         F.struct(F.col("restricted_at").alias("_x"), F.lit(True).alias("_inc")))
    queries = valid.select("case_id", "customer_id", F.explode(bound_pair).alias("_e")).select(
        "case_id", "customer_id", "_e._x", "_e._inc")
    ranks = count_before(queries, points, query_key=F.col("customer_id"), query_time=F.col("_x"),
                         inclusive=F.col("_inc"), point_key=F.col("customer_id"),
                         point_time=F.col("created_at"), bucket=bucket)
    in_window = ranks.groupBy("case_id").agg(
        (F.sum(F.when(~F.col("_inc"), F.col("_rank")).otherwise(0))
         - F.sum(F.when(F.col("_inc"), F.col("_rank")).otherwise(0))).alias("_points"))

    by_id = Window.partitionBy("customer_id", "case_id").orderBy("created_at")
    pairs = (points.withColumn("_next", F.lead("created_at").over(by_id))
             .where(F.col("_next").isNotNull())
             .select("customer_id", F.col("created_at").alias("_a"), F.col("_next").alias("_b")))
    if stage is not None:
        pairs = stage(pairs)
    if stage is not None and pairs.isEmpty():
        inside = in_window.select("case_id", F.lit(0).alias("_pairs")).limit(0)
    else:
        inside = pairs_inside(valid, pairs, bucket)

    return (bounds.select("case_id")
            .join(in_window, "case_id", "left")
            .join(inside, "case_id", "left")
            .select("case_id", (F.coalesce(F.col("_points"), F.lit(0))
                                - F.coalesce(F.col("_pairs"), F.lit(0))).cast("long").alias("prior_contacts")))


def clean_links(case_links: DataFrame) -> DataFrame:
    """Each link row with its cleaned first external id, repeats kept."""
    return case_links.select("case_id", first_external_id("external_ids").alias("external_id"))


def case_complaint_bridge(case_ids: DataFrame, case_links: DataFrame, complaints: DataFrame,
                          with_id: bool = True) -> DataFrame:
    """Distinct (case, cleaned external id, complaint columns) rows, or without the id.

    ``case_ids`` holds distinct case ids.  Links and complaints are not deduplicated,
    so a case can reach several complaints; a case without a link or a matching
    complaint keeps one row with NULL complaint columns.  Rows whose cleaned id is
    NULL cannot match and go around the complaint join, so the NULL key never
    gathers in one task.
    """
    complaint_cols = [c for c in complaints.columns if c != "external_id"]
    linked = case_ids.select("case_id").join(clean_links(case_links), "case_id", "left")
    matched = linked.where(F.col("external_id").isNotNull()).join(complaints, "external_id", "left")
    unmatched = linked.where(F.col("external_id").isNull()).select(
        "case_id", "external_id",
        *[F.lit(None).cast(complaints.schema[c].dataType).alias(c) for c in complaint_cols])
    rows = matched.select("case_id", "external_id", *complaint_cols).unionByName(unmatched)
    return (rows if with_id else rows.drop("external_id")).distinct()
