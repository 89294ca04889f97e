"""Merging changes into a stored fact instead of rebuilding it.

The fact of a case depends on its own cases rows and links, on the complaints
those links name, on the seller's restrictions before the case, and on the
seller's other cases (the prior contacts).  A merge works out which cohort cases
a batch of changes can reach this way, builds only their rows from the current
tables and carries every other stored row over.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens import config as C
from caselens.functions.columns import strict_long
from caselens.operators.filters import filter_restrictions, select_cohort
from caselens.operators.joins import clean_links
from caselens.operators.temporal import BucketFn, asof_latest, day_bucket
from caselens.plans.fact import build_case_fact
from caselens.sources import sinks
from caselens.sources.tables import Sources


@dataclass(frozen=True)
class Changes:
    """One batch of changed rows: for each key it names, all current rows of that key."""

    restrictions: DataFrame
    case_links: DataFrame
    complaints: DataFrame


def replace_rows(table: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """``table`` with the rows of every key in ``changed`` replaced by the changed ones; new keys are added."""
    kept = table.join(changed.select(key).distinct(), key, "left_anti")
    return kept.select(*table.columns).unionByName(changed, allowMissingColumns=True)


def updated_sources(sources: Sources, changes: Changes) -> Sources:
    """The source tables after the batch."""
    return replace(sources, restrictions=replace_rows(sources.restrictions, changes.restrictions, "restriction_key"),
                   case_links=replace_rows(sources.case_links, changes.case_links, "case_id"),
                   complaints=replace_rows(sources.complaints, changes.complaints, "external_id"))


def reached_cases(stored_fact: DataFrame, sources: Sources, changes: Changes, cohort: C.Cohort = C.CURRENT_COHORT,
                  bucket: BucketFn = day_bucket) -> DataFrame:
    """Distinct ids of the cohort cases whose fact rows the batch can alter.

    ``sources`` are the tables before the batch.  These are the cases whose links changed, those
    that named a changed complaint before or name it now, and those for which a changed restriction is, or was, at least as late as
    the stored one and not after the case.  A restriction that moved to another time or seller counts as it was
    and as it is now; one sent again unchanged reaches nothing.
    """
    rows = select_cohort(sources.cases, cohort).select("case_id", "customer_id", "created_at").distinct()
    links = clean_links(sources.case_links.unionByName(changes.case_links, allowMissingColumns=True))
    named = links.join(changes.complaints.select("external_id").distinct(), "external_id", "left_semi").select("case_id")

    columns = [c for c in sources.restrictions.columns if c in changes.restrictions.columns]
    before = (sources.restrictions.join(changes.restrictions.select("restriction_key").distinct(), "restriction_key", "left_semi")
              .select(*columns, F.lit(1).alias("_side")))
    versions = (before.unionByName(changes.restrictions.select(*columns, F.lit(2).alias("_side"))).distinct()
                .groupBy(*columns).agg(F.sum("_side").alias("_sides")).where("_sides < 3"))
    latest = asof_latest(rows, filter_restrictions(versions, cohort.infractions),
                         query_key=strict_long("customer_id", "customer_id"), query_time=F.col("created_at"),
                         point_key=F.col("user_id"), point_time=F.col("restricted_at"), value=F.col("restricted_at"), bucket=bucket)
    stored = stored_fact.select("case_id", "restricted_at").distinct()
    moved = (latest.where("_best IS NOT NULL").join(stored, "case_id", "left")
             .where(F.col("restricted_at").isNull() | (F.col("_best") >= F.col("restricted_at"))).select("case_id"))

    touched = changes.case_links.select("case_id").unionByName(named).unionByName(moved).distinct()
    return rows.select("case_id").join(touched, "case_id", "left_semi").distinct()


def affected_cases(sources: Sources, changed_cases: DataFrame, cohort: C.Cohort = C.CURRENT_COHORT,
                   earlier_cases: DataFrame | None = None) -> DataFrame:
    """Distinct case ids whose fact rows a set of changed cases rows can alter: their own, and those of
    every case of the same seller, whose prior contacts they are.

    With ``earlier_cases``, the cases table before the change, the sellers that the changed cases had then
    count too: a case that moved to another seller lowers the contacts of the old one, in the cohort or not.
    """
    sellers = changed_cases.select("customer_id")
    if earlier_cases is not None:
        sellers = sellers.unionByName(earlier_cases.join(changed_cases.select("case_id").distinct(), "case_id", "left_semi").select("customer_id"))
    sellers = sellers.where(F.col("customer_id").isNotNull()).distinct()
    same_seller = (select_cohort(sources.cases, cohort)
                   .join(sellers, "customer_id", "left_semi").select("case_id"))
    return same_seller.unionByName(changed_cases.select("case_id")).distinct()


def merge_fact(stored_fact: DataFrame, sources: Sources, touched: DataFrame, cohort: C.Cohort = C.CURRENT_COHORT) -> DataFrame:
    """The stored fact with the rows of the ``touched`` case ids replaced by freshly built ones.

    ``sources`` are the current tables.  Cases that left the cohort lose their rows.
    """
    touched = sinks.stage_table(touched, "touched_cases")
    fresh = build_case_fact(sources, cohort, only_cases=touched)
    kept = stored_fact.join(touched, "case_id", "left_anti")
    return kept.select(*stored_fact.columns).unionByName(fresh.select(*stored_fact.columns))


def upsert_case_fact(stored_fact: DataFrame, sources: Sources, changed_cases: DataFrame,
                     cohort: C.Cohort = C.CURRENT_COHORT, earlier_cases: DataFrame | None = None) -> DataFrame:
    """The stored fact after cases rows were added or changed; ``sources`` already hold them."""
    return merge_fact(stored_fact, sources, affected_cases(sources, changed_cases, cohort, earlier_cases), cohort)


def refresh_fact_incrementally(spark: SparkSession, root: str, sources: Sources, changed_cases: DataFrame,
                               as_of: dt.datetime, cohort: C.Cohort = C.CURRENT_COHORT, earlier_cases: DataFrame | None = None) -> sinks.Snapshot:
    """Merge changed cases into the latest published snapshot below ``root`` and publish
    the result as a new snapshot."""
    stored = sinks.read_current_fact(spark, root)
    return sinks.materialize_fact(upsert_case_fact(stored, sources, changed_cases, cohort, earlier_cases), root, as_of)


def refresh_fact_with_changes(spark: SparkSession, root: str, sources: Sources, changes: Changes, as_of: dt.datetime,
                              cohort: C.Cohort = C.CURRENT_COHORT) -> sinks.Snapshot:
    """Merge a batch of restriction, link and complaint changes into the latest published snapshot below ``root``.

    ``sources`` are the tables before the batch.  The result is published as one new
    snapshot; merging the same batch again gives the same fact.
    """
    stored = sinks.read_current_fact(spark, root)
    merged = merge_fact(stored, updated_sources(sources, changes), reached_cases(stored, sources, changes, cohort), cohort)
    return sinks.materialize_fact(merged, root, as_of)
