"""What a batch of changes altered in the fact, case by case."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.functions.columns import verdict_class
from caselens.plans.fact import FACT_COLUMNS

RESTRICTION = ("restricted_at", "infraction_type", "rule_name", "card")
COMPLAINT = ("received_at", "status", "complaint_text", "improvement_text")


def differing_cases(before: DataFrame, after: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct case ids whose set of distinct rows over ``columns`` differs; NULL equals NULL.

    A row that both sides have falls into one group with both marks, so no case's rows are brought together.
    """
    keys = list(dict.fromkeys(["case_id", *columns]))
    both = before.select(*keys, F.lit(1).alias("_side")).unionByName(after.select(*keys, F.lit(2).alias("_side")))
    return (both.groupBy(*keys).agg(F.min("_side").alias("_first"), F.max("_side").alias("_last"))
            .where("_first = _last").select("case_id").distinct())


def _summary(fact: DataFrame, name: str) -> DataFrame:
    return fact.groupBy("case_id").agg(
        F.max("prior_contacts").alias(f"contacts_{name}"),
        F.array_join(F.array_sort(F.collect_set(verdict_class("status"))), ",").alias(f"verdicts_{name}"))  # at most four classes


def fact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per case whose fact rows differ: whether its restriction or its complaints changed, and
    its prior contacts and verdict classes on both sides (NULL where the case has no rows)."""
    changed = differing_cases(before, after, FACT_COLUMNS)
    flag = lambda columns, name: differing_cases(before, after, columns).withColumn(name, F.lit(True))
    joined = (changed.join(flag(RESTRICTION, "restriction_changed"), "case_id", "left")
              .join(flag(COMPLAINT, "complaints_changed"), "case_id", "left")
              .join(_summary(before, "before"), "case_id", "left").join(_summary(after, "after"), "case_id", "left"))
    return joined.select("case_id", F.coalesce("restriction_changed", F.lit(False)).alias("restriction_changed"),
                         F.coalesce("complaints_changed", F.lit(False)).alias("complaints_changed"),
                         "contacts_before", "contacts_after", "verdicts_before", "verdicts_after")
