"""Runnable jobs: each takes a session and the folder holding the four source
tables (``cases``, ``restrictions``, ``case_links``, ``complaints`` as
``<name>.parquet``) and returns a DataFrame.

Jobs over the case fact build it as one lazy plan from the sources, so each is
self-contained; the scheduled refresh (``report_refresh``) stores the fact once
and derives every dataset from the stored copy instead.  Jobs that store
something write below the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens import config as C
from caselens.operators import audits as A
from caselens.operators import breakdowns as B
from caselens.operators import disputes as D
from caselens.operators import kpis as K
from caselens.operators import lists as L
from caselens.operators import metrics as M
from caselens.operators import monitoring as W
from caselens.operators import risk
from caselens.operators import series as S
from caselens.operators.filters import filter_restrictions, search_messages, select_cohort, slice_series
from caselens.operators.joins import case_complaint_bridge as bridge_cases
from caselens.operators.joins import clean_links
from caselens.plans import fact as P
from caselens.plans import report as R
from caselens.plans import upsert as U
from caselens.plans.change_log import fact_changes
from caselens.session import shared_dir
from caselens.sources import sinks
from caselens.sources import tables as T
from caselens.streaming.verdicts import complaint_verdict_counts, latest_per_complaint


def run_time() -> dt.datetime:
    """The run time, to the minute, as a UTC wall-clock time."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, second=0, microsecond=0)


def _sources(spark: SparkSession, sf_dir: str) -> T.Sources:
    return T.read_sources(spark, sf_dir)


def _fact(spark: SparkSession, sf_dir: str, staged: bool = True) -> DataFrame:
    """The case fact as a plan over the sources.

    Jobs that read no restriction or contact column pass ``staged=False``: their
    plan is left lazy, so Spark prunes the as-of and contact steps altogether instead
    of storing the per-case rows first.
    """
    src = _sources(spark, sf_dir)
    ctx = None if staged else P.case_context(src, stage=None)
    return P.report_columns(P.build_case_fact(src, context=ctx))


def _base(spark: SparkSession, sf_dir: str) -> DataFrame:
    return P.baseline_cohort_fact(_sources(spark, sf_dir))


def _root(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/caselens"


# --- sources and cohort ---------------------------------------------------------

def source_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Required columns of the four sources, present and typed; stops on a missing one and reports a mistyped one."""
    src = T.read_sources(spark, sf_dir, check=False)
    T.check_columns(src.as_dict())
    return T.validate_columns(src.as_dict(), spark)


def case_scope_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cases rows with NULL or malformed keys, stored in their own table, with the reason."""
    _, bad = T.split_quarantine(_sources(spark, sf_dir).cases)
    path = sinks.write_table(bad, f"{_root(spark)}/quarantine", run_time())
    return spark.read.parquet(path).select("case_id", F.col("quarantine_reason").alias("reason"))


def case_cohort_select(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current-cohort cases rows in the regulator-complaint scope, repeats kept."""
    src = _sources(spark, sf_dir)
    return select_cohort(src.cases, C.CURRENT_COHORT).select(*[c for c in src.cases.columns])


def restriction_scope_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restrictions of the in-scope infraction types, any date."""
    return filter_restrictions(_sources(spark, sf_dir).restrictions)


def first_external_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every case link with its cleaned first external id."""
    return clean_links(_sources(spark, sf_dir).case_links)


# --- context joins and the fact -------------------------------------------------

def latest_restriction_asof(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each current-cohort case with the seller's latest earlier in-scope restriction."""
    return P.case_context(_sources(spark, sf_dir)).restriction


def prior_contact_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each current-cohort case with the seller's distinct cases since the restriction."""
    return P.case_context(_sources(spark, sf_dir)).contacts


def case_complaint_bridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each current-cohort case with the complaint records reached through its links."""
    src = _sources(spark, sf_dir)
    return bridge_cases(select_cohort(src.cases, C.CURRENT_COHORT).select("case_id").distinct(), src.case_links, src.complaints)


def complaint_match_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many cohort cases and complaints match, and why the others don't."""
    src = _sources(spark, sf_dir)
    return A.complaint_match_audit(select_cohort(src.cases, C.CURRENT_COHORT), src.cases, clean_links(src.case_links), src.complaints)


def dispute_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cases joined into disputes by the complaints they share, so that each dispute can be counted once."""
    src = _sources(spark, sf_dir)
    return D.dispute_groups(src.cases, clean_links(src.case_links), src.complaints)


def open_complaint_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The chance that each undecided complaint is upheld, so that likely losses are handled first."""
    return risk.open_complaint_risk(_sources(spark, sf_dir).complaints)


def seller_contact_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per seller and day, cases opened and in-scope restrictions applied."""
    src = _sources(spark, sf_dir)
    return A.seller_contact_history(src.cases, filter_restrictions(src.restrictions))


def time_to_case_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How long after the latest restriction each current-cohort case was opened."""
    from caselens.functions.columns import elapsed_label

    cases = P.case_context(_sources(spark, sf_dir)).cases
    return cases.select("case_id", elapsed_label("created_at", "restricted_at", missing=C.OTHER_LABEL)
                        .alias("time_to_case"))


def hot_seller_contact_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per seller: cohort cases, and sum and maximum of their prior contacts."""
    ctx = P.case_context(_sources(spark, sf_dir))
    return M.hot_seller_contact_profile(ctx.cases, ctx.contacts)


def case_fact_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the current case fact, store it as a new published snapshot and read it back."""
    snapshot = sinks.materialize_fact(P.build_case_fact(_sources(spark, sf_dir)), f"{_root(spark)}/fact",
                                      run_time())
    return P.report_columns(spark.read.parquet(snapshot.path))


def _changes(spark: SparkSession, sf_dir: str) -> U.Changes:
    """The batch of changed rows that lies beside the source tables."""
    return U.Changes(*[spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")
                       for name in ("restriction_changes", "link_changes", "complaint_changes")])


def _merged(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored fact of the source tables, and the fact after the batch of changes."""
    src, root = _sources(spark, sf_dir), f"{_root(spark)}/merged-fact/{uuid.uuid4().hex}"
    before = sinks.materialize_fact(P.build_case_fact(src), root, run_time())
    after = U.refresh_fact_with_changes(spark, root, src, _changes(spark, sf_dir), run_time())
    return tuple(P.report_columns(spark.read.parquet(s.path)) for s in (before, after))


def restriction_change_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the fact, merge changed restrictions, links and complaints into it and read the new snapshot."""
    return _merged(spark, sf_dir)[1]


def fact_change_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What a batch of changes altered in each case's restriction, prior contacts and verdicts."""
    return fact_changes(*_merged(spark, sf_dir))


def fact_expiry_record(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the fact and return the record of when it was built and when it expires."""
    snapshot = sinks.materialize_fact(P.build_case_fact(_sources(spark, sf_dir)), f"{_root(spark)}/fact",
                                      run_time())
    return sinks.expiry_record(snapshot, spark)


def baseline_cohort_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prior-year cohort cases with their complaint statuses and verdicts."""
    return _base(spark, sf_dir)


# --- row labels -----------------------------------------------------------------

def case_elapsed_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How long each case row stayed open."""
    return M.case_elapsed_labels(_sources(spark, sf_dir).cases)


def sla_band_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The three SLA bands of each fact row."""
    return M.sla_band_labels(_fact(spark, sf_dir))


def risk_card_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Card and card key of each restriction."""
    return M.risk_card_labels(_sources(spark, sf_dir).restrictions)


def resolution_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Outcome label and key of each case row."""
    return M.resolution_labels(_sources(spark, sf_dir).cases)


def verdict_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict and detail class of each complaint row."""
    return M.verdict_labels(_sources(spark, sf_dir).complaints)


def message_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-line preview of each non-empty complaint text."""
    return M.message_preview(_sources(spark, sf_dir).complaints)


def prior_contact_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """With or without prior contact, per fact row."""
    return M.prior_contact_labels(_fact(spark, sf_dir))


def complaint_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keyword topics of each fact row's complaint text."""
    return M.tag_topics(_fact(spark, sf_dir, staged=False))


# --- report aggregates ------------------------------------------------------------

def cases_by_resolution_card(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly cases by outcome and card."""
    return M.cases_by_resolution_card(_fact(spark, sf_dir))


def cases_by_infraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly cases by infraction type."""
    return M.cases_by_infraction(_fact(spark, sf_dir))


def cases_by_rule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly cases by detection rule."""
    return M.cases_by_rule(_fact(spark, sf_dir))


def cases_by_subtype(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly cases by subtype."""
    return M.cases_by_subtype(_fact(spark, sf_dir, staged=False))


def cases_by_verdict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly cases by verdict class."""
    return M.cases_by_verdict(_fact(spark, sf_dir, staged=False))


def cases_by_sla_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly cases by joint SLA bands."""
    return M.cases_by_sla_bands(_fact(spark, sf_dir))


def cases_by_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cases by raw status text."""
    return M.cases_by_status(_fact(spark, sf_dir, staged=False))


def cases_by_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ranked cases per complaint topic."""
    return M.cases_by_topic(M.tag_topics(_fact(spark, sf_dir, staged=False)))


def cases_by_prior_contact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cases with and without prior contact."""
    return M.cases_by_prior_contact(_fact(spark, sf_dir))


def prior_contact_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly cases with and without prior contact, zero-filled."""
    return M.prior_contact_by_month(_fact(spark, sf_dir))


def time_to_case_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ranked cases per time-to-case label."""
    return M.time_to_case_histogram(_fact(spark, sf_dir))


def baseline_by_verdict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prior-year monthly cases by verdict."""
    return M.baseline_by_verdict(_base(spark, sf_dir))


def baseline_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prior-year headline totals."""
    return M.baseline_totals(_base(spark, sf_dir))


def latest_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 200 newest complaint messages."""
    return M.latest_messages(_fact(spark, sf_dir, staged=False))


def latest_improvements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 100 newest improvement notes."""
    return M.latest_improvements(_fact(spark, sf_dir, staged=False))


def approx_cases_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate distinct cases per month and verdict."""
    return M.approx_cases_by_verdict(_fact(spark, sf_dir, staged=False))


# --- series, KPIs and comparisons ------------------------------------------------

def _datasets(spark: SparkSession, sf_dir: str, options: R.ReportOptions = R.ReportOptions()) -> dict:
    fact = sinks.stage_table(_fact(spark, sf_dir), "report_fact")
    return R.report_datasets(fact, sinks.stage_table(_base(spark, sf_dir), "report_baseline"), options)


def dense_month_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Zero-filled label-by-month grids of the infraction, rule, subtype and verdict counts."""
    fact = sinks.stage_table(_fact(spark, sf_dir).select("case_id", "month", "infraction_type", "rule_name", "subtype", "status"), "series_fact")
    return S.labelled_grids(M.cases_by_infraction(fact), M.cases_by_rule(fact), M.cases_by_subtype(fact), M.cases_by_verdict(fact))


def resolution_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly series per outcome key."""
    return S.resolution_series(M.cases_by_resolution_card(_fact(spark, sf_dir)))


def card_series_by_outcome(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly card series of lifted and kept cases."""
    return S.card_series_by_outcome(M.cases_by_resolution_card(_fact(spark, sf_dir)))


def infraction_top_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten largest infraction types plus the remainder, monthly."""
    return S.infraction_top_series(M.cases_by_infraction(_fact(spark, sf_dir)))


def sla_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly band distributions of the three SLA legs."""
    return S.sla_series(M.cases_by_sla_bands(_fact(spark, sf_dir)))


def verdict_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly verdict series, zero-filled."""
    return S.verdict_series(M.cases_by_verdict(_fact(spark, sf_dir, staged=False)))


def baseline_monthly_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prior-year monthly total, analysed, upheld and rejected."""
    return S.baseline_monthly_series(M.baseline_by_verdict(_base(spark, sf_dir)))


def verdict_monthly_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly total and analysed cases."""
    return S.verdict_monthly_totals(M.cases_by_verdict(_fact(spark, sf_dir, staged=False)))


def status_detail_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inconclusive, cancelled and unregulated case counts."""
    return K.status_detail_kpis(M.cases_by_status(_fact(spark, sf_dir, staged=False)))


def case_kpis(spark: SparkSession, sf_dir: str, quarter: int | None = None, month: int | None = None) -> DataFrame:
    """Case headline counts for the chosen months (all months by default)."""
    res = S.resolution_series(M.cases_by_resolution_card(_fact(spark, sf_dir)))
    return K.case_kpis(res, C.select_months(quarter, month))


def verdict_kpis(spark: SparkSession, sf_dir: str, quarter: int | None = None,
                 month: int | None = None) -> DataFrame:
    """Regulator headline counts and shares for the chosen months (all by default)."""
    fact = _fact(spark, sf_dir, staged=False)
    return K.verdict_kpis(M.cases_by_verdict(fact), K.status_detail_kpis(M.cases_by_status(fact)),
                          C.select_months(quarter, month))


def cross_filter_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Case and verdict counts for every combination of rule, subtype, card and team filters."""
    return B.cross_filter_kpis(_fact(spark, sf_dir))


def report_filters_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Case and verdict KPIs of every month selection: all months, each quarter, each month."""
    fact = sinks.stage_table(_fact(spark, sf_dir).select("case_id", "month", "resolution", "card", "status"), "filters_fact")
    return K.kpi_grid(S.resolution_series(M.cases_by_resolution_card(fact)), M.cases_by_verdict(fact),
                      K.status_detail_kpis(M.cases_by_status(fact)), C.MONTH_SELECTIONS)


def rule_dispute_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per detection rule, how many restrictions are disputed and how the disputes end."""
    src = _sources(spark, sf_dir)
    context = P.case_context(src)
    fact = P.build_case_fact(src, context=context)
    return B.rule_dispute_rates(filter_restrictions(src.restrictions), context.restriction, fact)


def rule_surge_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Days on which a detection rule draws far more cases than in the four weeks before."""
    return W.rule_surge_alerts(_fact(spark, sf_dir))


def team_backlog_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per team and day, cases opened, closed and still open, with their age."""
    columns = ["case_id", "infraction_type", "created_date", "updated_date", "resolution"]
    return W.team_backlog_daily(_fact(spark, sf_dir).select(*columns))


def contact_escalation_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per month, channel and outcome, the share of contacts that a regulator case of the same seller follows."""
    src = _sources(spark, sf_dir)
    return W.contact_escalation_rates(src.cases, P.case_context(src).cases)


def topic_gap_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ranked words and phrases of the complaints that no keyword topic catches."""
    return W.topic_gap_terms(_fact(spark, sf_dir, staged=False))


def verdict_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly split of analysed cases."""
    return K.verdict_mix(M.cases_by_verdict(_fact(spark, sf_dir, staged=False)))


def analysis_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly analysed and not-analysed cases and shares."""
    return K.analysis_coverage(M.cases_by_verdict(_fact(spark, sf_dir, staged=False)))


def topic_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Topic cases as a share of the listed messages."""
    fact = _fact(spark, sf_dir)
    counts = K.list_counts(M.latest_messages(fact), M.latest_improvements(fact))
    return K.topic_share(M.cases_by_topic(M.tag_topics(fact)), counts)


def prior_contact_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each prior-contact class as a share of both."""
    return K.prior_contact_share(M.cases_by_prior_contact(_fact(spark, sf_dir)))


def upheld_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upheld rate of the current and the baseline period."""
    return K.upheld_rate(M.cases_by_verdict(_fact(spark, sf_dir, staged=False)),
                         M.baseline_totals(_base(spark, sf_dir)))


def year_over_year_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current and baseline monthly figures side by side."""
    fact, base = _fact(spark, sf_dir), _base(spark, sf_dir)
    return K.year_over_year_monthly(S.resolution_series(M.cases_by_resolution_card(fact)),
                                    M.cases_by_verdict(fact), M.baseline_by_verdict(base))


def period_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five-line comparison of the current period with the baseline."""
    return _datasets(spark, sf_dir)["period_summary"]


def list_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row counts of the message and improvement lists."""
    fact = _fact(spark, sf_dir)
    return K.list_counts(M.latest_messages(fact), M.latest_improvements(fact))


def top_subtypes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fifteen subtypes with the most cases over January to May."""
    return S.top_labels(M.cases_by_subtype(_fact(spark, sf_dir, staged=False)), "subtype")


def rules_ranked_by_period(spark: SparkSession, sf_dir: str, quarter: int | None = None,
                           month: int | None = None) -> DataFrame:
    """Rules ranked by their cases in the chosen months (all by default)."""
    rules = S.dense_month_series(M.cases_by_rule(_fact(spark, sf_dir)), "rule_name")
    return S.rank_series(rules, C.select_months(quarter, month)).withColumnRenamed("label", "rule_name")


def filter_options(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule and team labels offered as filters."""
    fact = _fact(spark, sf_dir)
    return R.filter_options(S.dense_month_series(M.cases_by_rule(fact), "rule_name"),
                            S.infraction_top_series(M.cases_by_infraction(fact)))


def series_slice(spark: SparkSession, sf_dir: str, series: str = "rules", label: str | None = None) -> DataFrame:
    """One label of a monthly series (rules, subtypes, teams, cards_lifted or cards_kept), or every label when it is empty or unknown."""
    fact = _fact(spark, sf_dir)
    build = {
        "rules": lambda: S.dense_month_series(M.cases_by_rule(fact), "rule_name"),
        "subtypes": lambda: S.dense_month_series(M.cases_by_subtype(fact), "subtype"),
        "teams": lambda: S.infraction_top_series(M.cases_by_infraction(fact)),
        "cards_lifted": lambda: S.card_series_of(M.cases_by_resolution_card(fact), "Retirou"),
        "cards_kept": lambda: S.card_series_of(M.cases_by_resolution_card(fact), "Manteve"),
    }
    if series not in build:
        raise ValueError(f"unknown series {series!r}; there are {', '.join(build)}")
    return slice_series(build[series](), label)


def message_search(spark: SparkSession, sf_dir: str, query: str | None = None) -> DataFrame:
    """Listed messages matching a query (all when empty)."""
    return search_messages(M.latest_messages(_fact(spark, sf_dir, staged=False)), query)


def complaint_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every complaint message with its full text, numbered newest first and stored so that a page is read by itself."""
    return spark.read.parquet(L.store_archive(_fact(spark, sf_dir, staged=False), f"{_root(spark)}/archive/{uuid.uuid4().hex}"))


def message_page(spark: SparkSession, sf_dir: str, query: str | None = None, page: int = 1) -> DataFrame:
    """One page of the searched message list."""
    return L.message_page(M.latest_messages(_fact(spark, sf_dir, staged=False)), query, page)


# --- scheduled refresh, export and streaming ------------------------------------

def report_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every report dataset as JSON with the refresh stamp; returns the manifest.

    The fact and the prior-year cohort are written once below the shared folder
    first, so the many datasets read them instead of recomputing their joins.
    """
    fact = sinks.stage_table(_fact(spark, sf_dir), "report_fact")
    base = sinks.stage_table(_base(spark, sf_dir), "report_baseline")
    return sinks.export_report(R.report_datasets(fact, base), f"{_root(spark)}/exports", run_time())


def report_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the fact once, derive and publish every dataset; returns the manifest."""
    return R.report_refresh(_sources(spark, sf_dir), _root(spark), run_time())


def complaint_verdict_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running monthly verdict counts of complaints read as a stream, each id at its latest record."""
    return complaint_verdict_counts(spark, f"{sf_dir.rstrip('/')}/complaints.parquet",
                                    f"{_root(spark)}/streams/complaint_latest_records")


def complaint_latest_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each complaint id with the month and verdict of its latest record: the per-id
    state the verdict stream keeps, computed over the whole table in one batch, so
    the stream's counts can be checked cell by cell."""
    return latest_per_complaint(_sources(spark, sf_dir).complaints)
