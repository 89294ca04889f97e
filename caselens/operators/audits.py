"""Checks of how the source tables fit together: complaint matches and the seller time line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.functions import columns as X

CASE_OUTCOMES = ("matched", "no_complaint", "no_id", "no_link")
COMPLAINT_OUTCOMES = ("linked", "unlinked")


def complaint_match_audit(cohort_rows: DataFrame, cases: DataFrame, links: DataFrame, complaints: DataFrame) -> DataFrame:
    """Six rows: each outcome of the cohort's cases and of all complaints, with its number and share of the side.

    A case is 'matched' if a link names a complaint, else 'no_complaint' if one has an id, 'no_id' if it has links, 'no_link'
    if it has none.  A complaint is 'linked' if a link of a known case names it.  ``links`` have cleaned ids
    (``clean_links``).  Links are reduced to distinct pairs and each case to its best one, so repeated rows change nothing.
    """
    known = complaints.select("external_id").distinct()
    pairs = links.select("case_id", "external_id").distinct()
    # NULL ids match nothing and would gather in one task of the join.
    named = pairs.where("external_id IS NOT NULL")
    best = (named.join(known.withColumn("_known", F.lit(True)), "external_id", "left")
            .select("case_id", F.when(F.col("_known"), 0).otherwise(1).alias("_place"))
            .unionByName(pairs.where("external_id IS NULL").select("case_id", F.lit(2).alias("_place")))
            .groupBy("case_id").agg(F.min("_place").alias("_place")))
    by_case = (cohort_rows.select("case_id").distinct().join(best, "case_id", "left")
               .select(F.lit("case").alias("side"), F.coalesce("_place", F.lit(3)).alias("_place")))
    linked = named.join(cases.select("case_id").distinct(), "case_id", "left_semi").select("external_id").distinct().withColumn("_linked", F.lit(0))
    by_complaint = known.join(linked, "external_id", "left").select(F.lit("complaint").alias("side"), F.coalesce("_linked", F.lit(1)).alias("_place"))

    counts = by_case.unionByName(by_complaint).groupBy("side", "_place").agg(F.count("*").alias("_n"))
    outcomes = [(side, place, outcome) for side, names in (("case", CASE_OUTCOMES), ("complaint", COMPLAINT_OUTCOMES)) for place, outcome in enumerate(names)]
    rows = (cohort_rows.sparkSession.createDataFrame(outcomes, "side string, _place int, outcome string")
            .join(counts, ["side", "_place"], "left").na.fill(0, ["_n"]))
    totals = counts.groupBy("side").agg(F.sum("_n").alias("_total"))
    return rows.join(totals, "side", "left").select("side", "outcome", F.col("_n").alias("n"), X.percent("_n", "_total").alias("pct"))


def seller_contact_history(cases: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Per seller text and day: distinct cases opened and restrictions applied, 0 when there is none.

    Sellers are the customer ids exactly as written and the restricted user ids as plain decimals.  The restrictions of a user
    show under every text that reads as that integer, so '00123' also has those of 123; a text with anything but ASCII digits has none.
    Both tables are counted per day before they meet.
    """
    opened = (cases.where("customer_id IS NOT NULL AND created_at IS NOT NULL")
              .groupBy(F.col("customer_id").alias("seller"), F.to_date("created_at").alias("day")).agg(F.count_distinct("case_id").alias("cases")))
    applied = (restrictions.where("user_id IS NOT NULL AND restricted_at IS NOT NULL")
               .groupBy("user_id", F.to_date("restricted_at").alias("day")).agg(F.count("*").alias("restrictions")))
    plain = applied.select(F.col("user_id").cast("string").alias("seller"), "day", "restrictions")
    # Other spellings of a user id, such as leading zeros; the plain one is there already.
    number = F.when(X.is_ascii_digits("seller"), F.col("seller").try_cast("long"))
    spelled = (opened.select("seller").distinct().withColumn("user_id", number)
               .where(F.col("user_id").isNotNull() & (F.col("user_id").cast("string") != F.col("seller"))))
    shown = plain.unionByName(spelled.join(applied, "user_id").select("seller", "day", "restrictions"))
    return (opened.join(shown, ["seller", "day"], "full")
            .select("seller", "day", F.coalesce("cases", F.lit(0)).alias("cases"), F.coalesce("restrictions", F.lit(0)).alias("restrictions")))
