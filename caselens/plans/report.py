"""The complete report: every dataset derived from one fact and one prior-year cohort.

``report_datasets`` returns DataFrames keyed by dataset name.  The first-level
aggregates (counts per verdict, per resolution and card, ..., and the two capped
lists) are built once and shared by the datasets derived from them.  Lazily,
each dataset run on its own recomputes the aggregates it uses from the fact, so
``stage`` can store each of them first and the derived datasets then read a few
small tables.  ``report_refresh`` is the scheduled job: store the fact once and
export every dataset in one Spark job, within which each shared aggregate is
computed once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from caselens import config as C
from caselens.operators import kpis as K
from caselens.operators import metrics as M
from caselens.operators import series as S
from caselens.operators.lists import message_page
from caselens.operators.filters import search_messages, slice_series
from caselens.plans.fact import baseline_cohort_fact, build_case_fact, report_columns
from caselens.sources import sinks
from caselens.sources.tables import Sources


@dataclass(frozen=True)
class ReportOptions:
    """What the filters of the report are set to."""

    quarter: int | None = None
    month: int | None = None
    rule: str | None = None
    query: str | None = None
    page: int = 1

    @property
    def months(self) -> tuple[int, ...]:
        return C.select_months(self.quarter, self.month)


def report_datasets(fact: DataFrame, base: DataFrame, options: ReportOptions = ReportOptions(),
                    stage: Callable[[DataFrame, str], DataFrame] | None = None) -> dict[str, DataFrame]:
    """Every report dataset over a case fact and a prior-year cohort.

    ``stage(df, name)``, when given, stores each first-level aggregate and returns a
    frame reading it back; without it every dataset is a lazy plan over the fact.
    """
    def shared(df: DataFrame, name: str) -> DataFrame:
        return stage(df, name) if stage is not None else df

    by_res_card = shared(M.cases_by_resolution_card(fact), "cases_by_resolution_card")
    by_inf = shared(M.cases_by_infraction(fact), "cases_by_infraction")
    by_rule = shared(M.cases_by_rule(fact), "cases_by_rule")
    by_sub = shared(M.cases_by_subtype(fact), "cases_by_subtype")
    by_verdict = shared(M.cases_by_verdict(fact), "cases_by_verdict")
    by_bands = shared(M.cases_by_sla_bands(fact), "cases_by_sla_bands")
    by_status = shared(M.cases_by_status(fact), "cases_by_status")
    topics = M.tag_topics(fact)
    by_topic = shared(M.cases_by_topic(topics), "cases_by_topic")
    by_prior = shared(M.cases_by_prior_contact(fact), "cases_by_prior_contact")
    base_by_verdict = shared(M.baseline_by_verdict(base), "baseline_by_verdict")
    base_totals = shared(M.baseline_totals(base), "baseline_totals")
    messages = shared(M.latest_messages(fact), "latest_messages")
    improvements = shared(M.latest_improvements(fact), "latest_improvements")
    res_series = S.resolution_series(by_res_card)
    rules = S.dense_month_series(by_rule, "rule_name")
    top_inf = S.infraction_top_series(by_inf)
    detail = K.status_detail_kpis(by_status)
    counts = K.list_counts(messages, improvements)
    rates = K.upheld_rate(by_verdict, base_totals)
    yoy = K.year_over_year_monthly(res_series, by_verdict, base_by_verdict)
    months = options.months
    return {
        "cases_by_resolution_card": by_res_card,
        "cases_by_infraction": by_inf,
        "cases_by_rule": by_rule,
        "cases_by_subtype": by_sub,
        "cases_by_verdict": by_verdict,
        "cases_by_sla_bands": by_bands,
        "cases_by_status": by_status,
        "cases_by_topic": by_topic,
        "cases_by_prior_contact": by_prior,
        "prior_contact_by_month": M.prior_contact_by_month(fact),
        "time_to_case_histogram": M.time_to_case_histogram(fact),
        "baseline_by_verdict": base_by_verdict,
        "baseline_totals": base_totals,
        "latest_messages": messages,
        "latest_improvements": improvements,
        "dense_month_series": S.labelled_grids(by_inf, by_rule, by_sub, by_verdict),
        "resolution_series": res_series,
        "card_series_by_outcome": S.card_series_by_outcome(by_res_card),
        "infraction_top_series": top_inf,
        "sla_series": S.sla_series(by_bands),
        "verdict_series": S.verdict_series(by_verdict),
        "baseline_monthly_series": S.baseline_monthly_series(base_by_verdict),
        "verdict_monthly_totals": S.verdict_monthly_totals(by_verdict),
        "status_detail_kpis": detail,
        "case_kpis": K.case_kpis(res_series, months),
        "verdict_kpis": K.verdict_kpis(by_verdict, detail, months),
        "verdict_mix": K.verdict_mix(by_verdict),
        "analysis_coverage": K.analysis_coverage(by_verdict),
        "topic_share": K.topic_share(by_topic, counts),
        "prior_contact_share": K.prior_contact_share(by_prior),
        "upheld_rate": rates,
        "year_over_year_monthly": yoy,
        "period_summary": K.period_summary(yoy, rates),
        "list_counts": counts,
        "top_subtypes": S.top_labels(by_sub, "subtype"),
        "rules_ranked_by_period": S.rank_series(rules, months).withColumnRenamed("label", "rule_name"),
        "filter_options": filter_options(rules, top_inf),
        "series_slice": slice_series(rules, options.rule),
        "message_search": search_messages(messages, options.query),
        "message_page": message_page(messages, options.query, options.page),
    }


def filter_options(rules: DataFrame, top_infractions: DataFrame) -> DataFrame:
    """Rule labels and team labels (top infractions without the remainder), alphabetical."""
    from pyspark.sql import functions as F

    rule = S.label_domain(rules).select(F.lit("rule").alias("kind"), "label", "position")
    team = S.label_domain(top_infractions, exclude=[C.OTHER_LABEL]).select(
        F.lit("team").alias("kind"), "label", "position")
    return rule.unionByName(team)


def report_refresh(sources: Sources, root: str, as_of: dt.datetime,
                   current: C.Cohort = C.CURRENT_COHORT, baseline: C.Cohort = C.BASELINE_COHORT,
                   options: ReportOptions = ReportOptions()) -> DataFrame:
    """Scheduled refresh: build and store the fact once, store the prior-year cohort,
    then export every dataset with the refresh stamp.  Returns the export manifest."""
    root = root.rstrip("/")
    snapshot = sinks.materialize_fact(build_case_fact(sources, current), f"{root}/fact", as_of)
    spark = sources.cases.sparkSession
    fact = report_columns(spark.read.parquet(snapshot.path))
    base_path = sinks.write_table(baseline_cohort_fact(sources, baseline), f"{root}/baseline", as_of)
    base = spark.read.parquet(base_path)
    return sinks.export_report(report_datasets(fact, base, options), f"{root}/exports", as_of)
