"""The case fact and the prior-year cohort.

``build_case_fact`` is cohort selection, the three context joins, the derived
report columns and a final distinct.  The per-case rows with their restriction
are stored once on the way (see ``case_context``); the rest is one lazy plan.
Reports read the fact back from a stored snapshot
(``caselens.sources.sinks.materialize_fact``) or, for one-off queries, run over
the lazy plan directly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens import config as C
from caselens.functions import columns as X
from caselens.operators.filters import filter_restrictions, select_cohort
from caselens.operators.joins import (
    RESTRICTION_COLUMNS,
    case_complaint_bridge,
    latest_restriction_asof,
    prior_contact_count,
    representative_case_rows,
)
from caselens.operators.temporal import BucketFn, day_bucket
from caselens.sources import sinks
from caselens.sources.tables import REQUIRED_COLUMNS, SOURCE_NAMES, Sources

# Columns of the fact in report order; extra case and complaint columns follow.
FACT_COLUMNS: tuple[str, ...] = (
    "case_id", "customer_id", "case_type", "subtype", "created_date", "month", "updated_date",
    "closed_month", "restricted_at", "infraction_type", "rule_name", "card", "prior_contacts",
    "received_at", "status", "complaint_text", "improvement_text", "days_to_regulator", "resolution",
    "case_age", "time_to_case", "band_restriction_regulator", "band_restriction_case",
    "band_regulator_case",
)


class FactSchemaError(ValueError):
    """A source column has a type that cannot pass through the fact."""


Stager = Callable[[DataFrame], DataFrame]


def stage_case_rows(cases: DataFrame) -> DataFrame:
    """Default stager: store the per-case rows below the session's shared folder."""
    return sinks.stage_table(cases, "case_context")


@dataclass(frozen=True)
class CaseContext:
    """The intermediate results of the fact, for jobs that report on one of them."""

    cohort_rows: DataFrame
    cases: DataFrame          # one row per case_id: representative case row, then its restriction columns
    restriction: DataFrame    # latest in-scope restriction per case_id
    contacts: DataFrame       # prior contacts per case_id
    bridge: DataFrame         # case to complaint rows


def case_context(sources: Sources, cohort: C.Cohort = C.CURRENT_COHORT,
                 bucket: BucketFn = day_bucket, only_cases: DataFrame | None = None,
                 stage: Stager | None = stage_case_rows) -> CaseContext:
    """The context joins of the cohort's cases; ``only_cases`` (a frame of case ids)
    limits them to those cases, while the whole cases table stays their history.

    The per-case rows (representative row joined to its restriction) feed the contact
    count, the complaint bridge and the fact, and the contact count reads them several
    times; ``stage`` stores them once so none of those branches repeats the cohort
    scans and the as-of sweep.  With ``stage=None`` they stay a lazy plan.
    """
    rows = select_cohort(sources.cases, cohort)
    if only_cases is not None:
        rows = rows.join(only_cases.select("case_id"), "case_id", "left_semi")
    restrictions = filter_restrictions(sources.restrictions, cohort.infractions)
    found = latest_restriction_asof(rows, restrictions, bucket=bucket)
    cases = representative_case_rows(rows, restrictions, bucket).join(found, "case_id", "left")
    if stage is not None:
        cases = stage(cases)
    restriction = cases.select(*found.columns)
    bounds = cases.select("case_id", "customer_id", "created_at", "restricted_at")
    contacts = prior_contact_count(bounds, sources.cases, bucket, stage)
    bridge = case_complaint_bridge(cases.select("case_id"), sources.case_links, sources.complaints, with_id=False)
    return CaseContext(rows, cases, restriction, contacts, bridge)


def _free_names(df: DataFrame, own: Iterable[str], taken: Iterable[str], prefix: str) -> DataFrame:
    """``df`` with every column that isn't its ``own`` and whose name is taken renamed to ``<prefix><name>``."""
    used = {c.lower() for c in (*taken, *df.columns)}
    for column in df.columns:
        if column not in own and column.lower() in {c.lower() for c in taken}:
            name = prefix + column
            while name.lower() in used:
                name = prefix + name
            used.add(name.lower())
            df = df.withColumnRenamed(column, name)
    return df


def with_free_names(sources: Sources) -> Sources:
    """The sources with extra case and complaint columns renamed where the fact has a column of that name.

    An extra ``month`` of the cases becomes ``case_month``, an extra ``card`` of the
    complaints ``complaint_card``, so both pass through beside the fact's own.
    """
    own = {name: [c for c, _ in REQUIRED_COLUMNS[name]] for name in SOURCE_NAMES}
    taken = {*FACT_COLUMNS, *RESTRICTION_COLUMNS, *own["complaints"]}
    cases = _free_names(sources.cases, own["cases"], taken, "case_")
    complaints = _free_names(sources.complaints, own["complaints"], {*taken, *cases.columns}, "complaint_")
    maps = [f.name for df in (cases, complaints) for f in df.schema.fields if f.dataType.typeName() == "map"]
    if maps:
        raise FactSchemaError(f"map columns {maps} cannot pass through the fact's distinct")
    return replace(sources, cases=cases, complaints=complaints)


def derive_fact_columns(joined: DataFrame) -> DataFrame:
    """Report columns of a joined (case, restriction, contacts, complaint) row."""
    return (joined
            .withColumn("created_date", F.to_date("created_at"))
            .withColumn("month", F.month("created_at"))
            .withColumn("updated_date", F.to_date("updated_at"))
            .withColumn("closed_month", F.month("updated_at"))
            .withColumn("status", X.report_status("status"))
            .withColumn("days_to_regulator", X.clamped_day_gap("received_at", "restricted_at"))
            .withColumn("card", X.risk_card("risk_level"))
            .withColumn("resolution", X.resolution_label("resolution_code"))
            .withColumn("case_age", X.elapsed_label("updated_at", "created_at"))
            .withColumn("time_to_case", X.elapsed_label("created_at", "restricted_at", missing=C.OTHER_LABEL))
            .withColumn("band_restriction_regulator", X.sla_band(X.day_gap("received_at", "restricted_at")))
            .withColumn("band_restriction_case", X.sla_band(X.day_gap("created_at", "restricted_at")))
            .withColumn("band_regulator_case", X.sla_band(X.day_gap("created_at", "received_at"))))


def build_case_fact(sources: Sources, cohort: C.Cohort = C.CURRENT_COHORT,
                    bucket: BucketFn = day_bucket, context: CaseContext | None = None,
                    only_cases: DataFrame | None = None) -> DataFrame:
    """One row per case and distinct complaint: the report columns of ``FACT_COLUMNS``
    followed by every other case column, the restriction's key, detection type and
    reason, and any extra complaint column (see ``with_free_names``).  ``only_cases`` limits the fact to the
    listed case ids."""
    sources = with_free_names(sources)
    ctx = context or case_context(sources, cohort, bucket, only_cases)
    joined = (ctx.cases
              .join(ctx.contacts, "case_id", "left")
              .join(ctx.bridge, "case_id", "left"))
    fact = derive_fact_columns(joined)
    extras = [c for c in fact.columns if c not in FACT_COLUMNS]
    # Distinct already: one row per case on every side but the bridge, whose rows are distinct.
    return fact.select(*FACT_COLUMNS, *extras)


def report_columns(fact: DataFrame) -> DataFrame:
    """The fact restricted to its report columns."""
    return fact.select(*FACT_COLUMNS)


def baseline_cohort_fact(sources: Sources, cohort: C.Cohort = C.BASELINE_COHORT) -> DataFrame:
    """Prior-year cohort: distinct (case_id, month, status, verdict) rows.

    Restrictions play no part: the as-of join would only pick one row per case,
    which the representative row already does, so it is skipped.
    """
    one_per_case = representative_case_rows(select_cohort(sources.cases, cohort)).select("case_id", "created_at")
    bridge = case_complaint_bridge(one_per_case.select("case_id"), sources.case_links, sources.complaints)
    return (one_per_case.join(bridge.select("case_id", "status"), "case_id", "left")
            .select("case_id", F.month("created_at").alias("month"), "status",
                    X.verdict_class("status").alias("verdict"))
            .distinct())
