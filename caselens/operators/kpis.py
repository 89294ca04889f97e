"""Headline counts, shares and period comparisons.

All inputs are small aggregated series; one-row results are combined through
joins on a constant key with a side that is proven to hold one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselens import config as C
from caselens.functions import columns as X
from caselens.operators.series import verdict_wide


def months_text(months: Sequence[int]) -> str:
    return ",".join(str(m) for m in months)


def _one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put the columns of a one-row frame beside every row of ``left``."""
    return (left.withColumn("_j", F.lit(1))
            .join(F.broadcast(right.withColumn("_j", F.lit(1))), "_j").drop("_j"))


def _key_sums(column: str, names: dict[str, str]) -> list[Column]:
    """Sums of ``cases`` by the value of ``column``, and their total; 0 when there are none."""
    total = F.coalesce(F.sum("cases"), F.lit(0)).cast("long").alias("total")
    return [total, *[F.coalesce(F.sum(F.when(F.col(column) == key, F.col("cases"))), F.lit(0)).cast("long").alias(name)
                     for name, key in names.items()]]


_CASE_SUMS = {"open": "Sem", "lifted": "Retirou", "kept": "Manteve", "other": "Outros"}
_VERDICT_SUMS = {v: v for v in C.VERDICTS}


def _case_columns() -> list[Column | str]:
    return ["total", "open", (F.col("total") - F.col("open")).alias("closed"), "lifted", "kept", "other"]


def _verdict_columns() -> list[Column | str]:
    analysed = F.col("imp") + F.col("proc") + F.col("out")
    shares = [X.percent(F.col(name), F.col("total")).alias(f"{name}_pct") for name in ("inconclusive", "cancelled", "unregulated")]
    return ["total", "nao", "proc", "imp", analysed.alias("analysed"), "inconclusive", "cancelled", "unregulated",
            X.percent("nao", "total").alias("nao_pct"), X.percent("proc", "total").alias("proc_pct"),
            X.percent("imp", "total").alias("imp_pct"), X.percent(analysed, F.col("total")).alias("analysed_pct"), *shares,
            X.percent(F.col("proc"), analysed).alias("proc_of_analysed_pct"),
            X.percent(F.col("imp"), analysed).alias("imp_of_analysed_pct")]


def case_kpis(resolution_series: DataFrame, months: Sequence[int]) -> DataFrame:
    """Total, open, closed, lifted, kept and other cases over the chosen months."""
    chosen = resolution_series.where(F.col("month").isin(list(months)))
    return chosen.agg(*_key_sums("resolution_key", _CASE_SUMS)).select(F.lit(months_text(months)).alias("months"), *_case_columns())


def status_detail_kpis(by_status: DataFrame) -> DataFrame:
    """Cases of inconclusive, cancelled and unregulated statuses, all months, 0 when none."""
    detail = X.status_detail("status")

    def kind_sum(kind):
        return F.coalesce(F.sum(F.when(detail == kind, F.col("cases"))), F.lit(0)).cast("long").alias(kind)

    return by_status.agg(kind_sum("inconclusive"), kind_sum("cancelled"), kind_sum("unregulated"))


def verdict_kpis(by_verdict: DataFrame, detail_kpis: DataFrame, months: Sequence[int]) -> DataFrame:
    """Verdict counts of the chosen months, the all-month detail counts, and their
    shares of the total (NULL when the total is 0); upheld and rejected also as
    shares of the analysed cases."""
    counts = by_verdict.where(F.col("month").isin(list(months))).agg(*_key_sums("verdict", _VERDICT_SUMS))
    return _one_row_join(counts, detail_kpis).select(F.lit(months_text(months)).alias("months"), *_verdict_columns())


def kpi_grid(resolution_series: DataFrame, by_verdict: DataFrame, detail_kpis: DataFrame, selections: Sequence[Sequence[int]]) -> DataFrame:
    """``case_kpis`` and ``verdict_kpis`` of every selection of months, one row each.

    Each month's counts are added to every selection that has the month; a selection without cases keeps its row.
    """
    chosen = by_verdict.sparkSession.createDataFrame([(months_text(s), m) for s in selections for m in s], "months string, month int")
    cases = chosen.join(resolution_series, "month", "left").groupBy("months").agg(*_key_sums("resolution_key", _CASE_SUMS))
    verdicts = chosen.join(by_verdict, "month", "left").groupBy("months").agg(*_key_sums("verdict", _VERDICT_SUMS))
    return (cases.select("months", *_case_columns()).withColumnRenamed("total", "case_total")
            .join(_one_row_join(verdicts, detail_kpis).select("months", *_verdict_columns()).withColumnRenamed("total", "verdict_total"), "months"))


def verdict_mix(by_verdict: DataFrame, months=C.REPORT_MONTHS) -> DataFrame:
    """Per month, rejected, upheld and otherwise closed as shares of analysed; NULL when none."""
    w = verdict_wide(by_verdict, months)
    analysed = F.col("imp") + F.col("proc") + F.col("out")
    return w.select("month", X.percent(F.col("imp"), analysed).alias("imp_pct"),
                    X.percent(F.col("proc"), analysed).alias("proc_pct"),
                    X.percent(F.col("out"), analysed).alias("out_pct"))


def analysis_coverage(by_verdict: DataFrame, months=C.REPORT_MONTHS) -> DataFrame:
    """Per month, analysed and not analysed cases and their shares of the total; 0 when empty."""
    w = verdict_wide(by_verdict, months)
    analysed = F.col("imp") + F.col("proc") + F.col("out")
    total = analysed + F.col("nao")
    return w.select("month", analysed.cast("long").alias("analysed"), F.col("nao").alias("not_analysed"),
                    X.percent(analysed, total, on_zero=0).alias("analysed_pct"),
                    X.percent(F.col("nao"), total, on_zero=0).alias("not_analysed_pct"))


def list_counts(messages: DataFrame, improvements: DataFrame) -> DataFrame:
    """Row counts of the two capped lists."""
    m = messages.agg(F.count(F.lit(1)).cast("long").alias("messages"))
    i = improvements.agg(F.count(F.lit(1)).cast("long").alias("improvements"))
    return _one_row_join(m, i)


def topic_share(by_topic: DataFrame, counts: DataFrame) -> DataFrame:
    """Topic cases as a percentage of the listed messages (denominator at least 1)."""
    denom = counts.select(F.greatest(F.col("messages"), F.lit(1)).alias("_d"))
    return _one_row_join(by_topic, denom).select(
        "topic", "cases", "rank", X.percent(F.col("cases"), F.col("_d")).alias("pct"))


def prior_contact_share(by_prior_contact: DataFrame) -> DataFrame:
    """Each prior-contact class as a percentage of both; NULL when both are 0."""
    total = by_prior_contact.agg(F.sum("cases").alias("_d"))
    return _one_row_join(by_prior_contact, total).select(
        "label", "cases", X.percent(F.col("cases"), F.col("_d")).alias("pct"))


def upheld_rate(by_verdict: DataFrame, base_totals: DataFrame, months=C.REPORT_MONTHS) -> DataFrame:
    """Analysed count and upheld rate of the current period (verdict classes of the
    month domain) and of the baseline (its headline totals).  Rates round half to
    even; 0 when nothing was analysed."""
    chosen = by_verdict.where(F.col("month").isin(list(months)))
    analysed = F.col("verdict").isin(list(C.ANALYSED_VERDICTS))
    current = chosen.agg(
        F.coalesce(F.sum(F.when(analysed, F.col("cases"))), F.lit(0)).cast("long").alias("analysed"),
        F.coalesce(F.sum(F.when(F.col("verdict") == "proc", F.col("cases"))), F.lit(0)).cast("long")
        .alias("upheld")).select(F.lit("current").alias("period"), "analysed", "upheld")
    base = base_totals.select(F.lit("baseline").alias("period"), F.col("analysed").cast("long"),
                              F.col("upheld").cast("long"))
    return current.unionByName(base).select(
        "period", "analysed", "upheld", X.percent_half_even("upheld", "analysed", on_zero=0).alias("rate"))


def year_over_year_monthly(resolution_series: DataFrame, by_verdict: DataFrame, base_by_verdict: DataFrame,
                           months=C.REPORT_MONTHS) -> DataFrame:
    """Current and baseline monthly totals, analysed, upheld and rejected side by side.

    The current total is the sum of the outcome series; the baseline total the sum
    over its verdicts.  Rates are 0 when nothing was analysed.
    """
    months = list(months)
    cur_total = (resolution_series.where(F.col("month").isin(months))
                 .groupBy("month").agg(F.sum("cases").cast("long").alias("cur_total")))
    cur = verdict_wide(by_verdict, months).select(
        "month", (F.col("imp") + F.col("proc") + F.col("out")).alias("cur_analysed"),
        F.col("proc").alias("cur_proc"), F.col("imp").alias("cur_imp"))
    base = verdict_wide(base_by_verdict, months).select(
        "month", (F.col("imp") + F.col("proc") + F.col("out") + F.col("nao")).alias("base_total"),
        (F.col("imp") + F.col("proc") + F.col("out")).alias("base_analysed"),
        F.col("proc").alias("base_proc"), F.col("imp").alias("base_imp"))
    joined = cur_total.join(cur, "month", "full").join(base, "month", "full")
    counts = [c for c in ("cur_total", "cur_analysed", "cur_proc", "cur_imp",
                          "base_total", "base_analysed", "base_proc", "base_imp")]
    filled = joined.select(F.col("month").cast("int"),
                           *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
    return filled.select(
        "month", *counts,
        X.percent("cur_proc", "cur_analysed", on_zero=0).alias("cur_upheld_pct"),
        X.percent("cur_imp", "cur_analysed", on_zero=0).alias("cur_rejected_pct"),
        X.percent("base_proc", "base_analysed", on_zero=0).alias("base_upheld_pct"),
        X.percent("base_imp", "base_analysed", on_zero=0).alias("base_rejected_pct"))


def period_summary(yoy: DataFrame, rates: DataFrame) -> DataFrame:
    """Five comparison lines: total, analysed, upheld, rejected and the upheld rate,
    each with current, baseline, change and direction."""
    sums = yoy.agg(*[F.sum(c).cast("double").alias(c) for c in (
        "cur_total", "base_total", "cur_analysed", "base_analysed", "cur_proc", "base_proc",
        "cur_imp", "base_imp")])
    r = rates.agg(F.max(F.when(F.col("period") == "current", F.col("rate"))).alias("cur_rate"),
                  F.max(F.when(F.col("period") == "baseline", F.col("rate"))).alias("base_rate"))
    both = _one_row_join(sums, r)
    lines = F.expr("""stack(5,
        'total', cur_total, base_total, 0,
        'analysed', cur_analysed, base_analysed, 0,
        'upheld', cur_proc, base_proc, 0,
        'rejected', cur_imp, base_imp, 0,
        'upheld_rate', cur_rate, base_rate, 1) as (metric, current, baseline, is_rate)""")
    stacked = both.select(lines)
    change = F.when(F.col("is_rate") == 1, X.point_change("current", "baseline")).otherwise(
        X.percent_change("current", "baseline"))
    return stacked.select("metric", F.col("current").cast("double"), F.col("baseline").cast("double"),
                          change.alias("change"), X.direction("current", "baseline").alias("direction"))
