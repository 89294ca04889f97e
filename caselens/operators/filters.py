"""Row filters: cohort period and scope, restriction scope, presence tests and
the slicing of monthly series by month or label."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens import config as C


def filter_period(df: DataFrame, start: dt.date, end: dt.date | None = None,
                  time_col: str = "created_at") -> DataFrame:
    """Keep rows whose calendar day of ``time_col`` lies in [start, end]; no end means open."""
    day = F.to_date(F.col(time_col))
    cond = day >= F.lit(start)
    if end is not None:
        cond = cond & (day <= F.lit(end))
    return df.where(cond)


def filter_case_scope(cases: DataFrame, scope: C.CaseScope) -> DataFrame:
    """Exact tests on case type, channel and the subtype allow-list (each code a whole
    string), then the exclusions, which let NULL values pass."""
    cond = ((F.col("case_type") == scope.case_type)
            & (F.col("channel") == scope.channel)
            & F.col("subtype").isin(list(scope.subtypes)))
    return exclude_values(cases.where(cond), scope.excluded)


def exclude_values(df: DataFrame, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """Drop rows where a column equals a value; NULL never equals, so it stays."""
    for column, value in pairs:
        df = df.where(~F.col(column).eqNullSafe(F.lit(value)))
    return df


def select_cohort(cases: DataFrame, cohort: C.Cohort) -> DataFrame:
    """Every cases row of the cohort, repeats kept, columns unchanged."""
    return filter_case_scope(filter_period(cases, cohort.start, cohort.end), cohort.scope)


def filter_restrictions(restrictions: DataFrame, infractions: Iterable[str] = C.SCOPE_INFRACTIONS) -> DataFrame:
    """Restrictions of the in-scope infraction types, any date."""
    return restrictions.where(F.col("infraction_type").isin(list(infractions)))


def filter_present(df: DataFrame, column: str, also_drop: Iterable[str] = ()) -> DataFrame:
    """Drop NULL values of ``column`` and the listed values; white space counts as present."""
    cond = F.col(column).isNotNull()
    drop = list(also_drop)
    if drop:
        cond = cond & ~F.col(column).isin(drop)
    return df.where(cond)


def slice_months(series: DataFrame, months: Iterable[int], month_col: str = "month") -> DataFrame:
    """Rows of the chosen months."""
    return series.where(F.col(month_col).isin(list(months)))


def slice_series(series: DataFrame, label: str | None, label_col: str = "label") -> DataFrame:
    """Rows of one label; every row when the label is empty, NULL or matches none."""
    if label is None or label == "":
        return series
    hit = F.col(label_col) == F.lit(label)
    # One-row flag: does the label exist?  Joined on a constant key, so the
    # broadcast side is proven to hold a single row.
    found = series.agg(F.max(F.when(hit, 1).otherwise(0)).alias("_found")).withColumn("_j", F.lit(1))
    return (series.withColumn("_j", F.lit(1))
            .join(F.broadcast(found), "_j")
            .where(hit | (F.coalesce(F.col("_found"), F.lit(0)) == 0))
            .drop("_j", "_found"))


def search_messages(messages: DataFrame, query: str | None) -> DataFrame:
    """Rows whose seller or case id contains the lower-cased query literally, or whose
    lower-cased message contains it.  An empty query keeps every row."""
    if not query:
        return messages
    q = query.lower()
    return messages.where(F.col("seller").contains(q) | F.col("case_id").contains(q)
                          | F.lower(F.col("message")).contains(q))
