"""Physical plans of the heavy jobs: no nested-loop or Cartesian joins, no Python
in the fact, one scan of the text for the topics."""

import contextlib
import io

from caselens.operators.metrics import tag_topics
from caselens.plans.fact import build_case_fact
from caselens.sources.tables import read_sources


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_has_no_quadratic_join(spark, data_dir):
    plan = plan_text(build_case_fact(read_sources(spark, f"{data_dir}/sf0.001")))
    assert "NestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan
    assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_topics_scan_text_once(spark, data_dir):
    src = read_sources(spark, f"{data_dir}/sf0.001")
    plan = plan_text(tag_topics(src.complaints.withColumn("case_id", src.complaints.external_id.cast("string"))))
    assert plan.count("FileScan") == 1 and "Generate explode" in plan


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    from caselens import config as C
    from caselens.operators.filters import select_cohort
    src = read_sources(spark, f"{data_dir}/sf0.001")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        select_cohort(src.cases, C.CURRENT_COHORT).select("case_id").explain("formatted")
    plan = out.getvalue()
    assert "GreaterThanOrEqual(created_at,2026-01-01T00:00)" in plan
    assert "EqualTo(case_type,cc-commerce)" in plan and "In(subtype, [" in plan
    assert ("ReadSchema: struct<case_id:string,created_at:timestamp_ntz,case_type:string,channel:string,"
            "subtype:string,routing:string,reason:string>") in plan


def test_contact_count_reads_cases_a_bounded_number_of_times(spark, data_dir):
    # The per-case rows are stored once, so the count's branches scan the stored
    # rows, not the cohort selection and the as-of sweep again.
    from caselens.plans.fact import case_context
    ctx = case_context(read_sources(spark, f"{data_dir}/sf0.001"))
    plan = plan_text(ctx.contacts)
    assert plan.count("cases.parquet") <= 4
    assert plan.count("restrictions.parquet") == 0


def test_verdict_counts_skip_the_sweeps(spark, data_dir):
    from caselens import jobs
    plan = jobs.cases_by_verdict(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "_best" not in plan and "_rank" not in plan and "restrictions.parquet" not in plan
