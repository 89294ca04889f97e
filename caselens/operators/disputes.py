"""Disputes: cases that share regulator complaints, directly or through other cases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.functions import columns as X
from caselens.sources.sinks import stage_table


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``links`` (a, b) between ids -> (id, lowest), the smallest id that each linked id reaches in either direction.

    Each pass ties the neighbours of an id to the smallest of them: first those above the id, then
    those not above it.  Chains fold up on the way, so the passes grow with the logarithm of the longest
    chain, and each is an aggregation and a join whose result is stored.  The smallest ids themselves have no row.
    """
    def tied(pairs: DataFrame, upward: bool) -> DataFrame:
        """(id, lowest): every neighbour above, or not above, an id with the smallest neighbour of that id, itself included."""
        both = pairs if not upward else pairs.unionAll(pairs.select(F.col("lowest").alias("id"), F.col("id").alias("lowest")))
        smallest = both.groupBy("id").agg(F.least("id", F.min("lowest")).alias("_low"))
        met = both.join(smallest, "id")
        if upward:
            return met.where("lowest > id").select(F.col("lowest").alias("id"), F.col("_low").alias("lowest")).distinct()
        below = met.where("lowest > _low").select(F.col("lowest").alias("id"), F.col("_low").alias("lowest"))
        return smallest.select("id", F.col("_low").alias("lowest")).unionAll(below).distinct()

    def mark(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "lowest")), F.bit_xor(F.xxhash64("lowest", "id"))).first())

    pairs = stage_table(links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("lowest")).distinct(), "dispute_links")
    seen, now = None, mark(pairs)
    while now[0] and now != seen:
        pairs = stage_table(tied(tied(pairs, upward=True), upward=False), "dispute_links")
        seen, now = now, mark(pairs)
    return pairs


def dispute_groups(cases: DataFrame, links: DataFrame, complaints: DataFrame) -> DataFrame:
    """Each case with its dispute and the dispute's distinct cases, complaints, sellers and verdicts.

    ``links`` are cleaned (case_id, external_id) rows.  A dispute holds all cases that any chain of shared
    complaints connects, and is named after its smallest case id; a case without a complaint stands alone.  Links to
    unknown cases or complaints connect nothing, and rows without a case id have no result.

    A complaint ties its cases to the smallest of them, one link per case, so one that many cases
    share makes no pairs.  The figures of a dispute are aggregated before they return to its cases.
    """
    sellers = cases.where("case_id IS NOT NULL").select("case_id", "customer_id").distinct()
    verdicts = complaints.select("external_id", X.verdict_class("status").alias("verdict")).distinct()
    matched = stage_table(links.distinct().join(verdicts, "external_id").join(sellers.select("case_id"), "case_id", "left_semi"), "dispute_matches")

    first = matched.groupBy("external_id").agg(F.min("case_id").alias("b"))
    lowest = smallest_reachable(matched.select("external_id", F.col("case_id").alias("a")).join(first, "external_id").select("a", "b"))
    lowest = lowest.withColumnRenamed("id", "case_id")
    dispute = F.coalesce("lowest", "case_id").alias("dispute_id")

    members = stage_table(sellers.join(lowest, "case_id", "left").select("case_id", dispute, "customer_id"), "dispute_members")
    held = (matched.join(lowest, "case_id", "left").select(dispute, "external_id", "verdict").groupBy("dispute_id")
            .agg(F.count_distinct("external_id").alias("complaints"), F.array_join(F.sort_array(F.collect_set("verdict")), ",").alias("verdicts")))
    figures = stage_table(members.groupBy("dispute_id").agg(F.count_distinct("case_id").alias("cases"), F.count_distinct("customer_id").alias("sellers"))
                          .join(held, "dispute_id", "left"), "dispute_figures")
    return members.select("case_id", "dispute_id").distinct().join(figures, "dispute_id").select(
        "case_id", "dispute_id", "cases", F.coalesce("complaints", F.lit(0)).cast("long").alias("complaints"), "sellers",
        F.coalesce("verdicts", X.verdict_class(F.lit(None).cast("string"))).alias("verdicts"))
