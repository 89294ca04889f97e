"""Merging changes into the stored fact, the row that represents a case, and extra source columns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caselens import jobs
from caselens.operators.joins import pairs_inside
from caselens.plans.change_log import fact_changes
from caselens.plans.fact import build_case_fact, report_columns
from caselens.plans.upsert import Changes, reached_cases, refresh_fact_with_changes, updated_sources
from caselens.sources import sinks
from caselens.sources.tables import Sources, read_sources, validate_columns
from helpers import bag
from test_fact_fixture import CASES, COMPLAINTS, LINKS, RESTRICTIONS, case, day


def changes_of(spark, folder):
    return Changes(*[spark.read.parquet(f"{folder}/{n}.parquet") for n in ("restriction_changes", "link_changes", "complaint_changes")])


def test_merge_equals_a_rebuild_twice_in_a_row(spark, data_dir, tmp_path):
    src, changes = read_sources(spark, f"{data_dir}/odd"), changes_of(spark, f"{data_dir}/odd")
    stored = build_case_fact(src)
    first = sinks.materialize_fact(stored, str(tmp_path), dt.datetime(2026, 7, 1))
    want = bag(report_columns(build_case_fact(updated_sources(src, changes))).collect())
    for n in (2, 3):
        merged = refresh_fact_with_changes(spark, str(tmp_path), src, changes, dt.datetime(2026, 7, n))
        assert bag(report_columns(spark.read.parquet(merged.path)).collect()) == want
    before = spark.read.parquet(first.path)
    assert reached_cases(before, src, changes).count() < before.select("case_id").distinct().count() / 2


@pytest.fixture(scope="module")
def sources(spark):
    return Sources(
        spark.createDataFrame([case("a", "1", day(2, 1)), case("b", "1", day(2, 5)), case("c", "2", day(2, 1)), case("d", "3", day(2, 1))], CASES),
        spark.createDataFrame([(1, 1, day(1, 1), "CUENTA_LARANJA", "r1", "1"), (2, 2, day(1, 1), "CUENTA_LARANJA", "r2", "1")], RESTRICTIONS),
        spark.createDataFrame([("a", ["1"]), ("c", ["2"]), ("d", ["4"])], LINKS),
        spark.createDataFrame([(1, day(1, 2), None, "t", None), (2, day(1, 2), "Encerrada procedente", "t", None)], COMPLAINTS))


def test_change_log_names_what_moved(spark, sources):
    changes = Changes(
        spark.createDataFrame([(1, 1, day(2, 3), "CUENTA_LARANJA", "r1", "1"), (2, 2, day(1, 1), "CUENTA_LARANJA", "r2", "1")], RESTRICTIONS),
        spark.createDataFrame([("c", ["2"]), ("c", ["2"])], LINKS),  # sent again unchanged
        spark.createDataFrame([(4, day(1, 9), "Encerrada improcedente", "new", None)], COMPLAINTS))
    before, after = build_case_fact(sources), build_case_fact(updated_sources(sources, changes))
    got = {r.case_id: tuple(r)[1:] for r in fact_changes(before, after).collect()}
    assert got == {"a": (True, False, 0, 0, "nao", "nao"), "b": (True, False, 1, 0, "nao", "nao"), "d": (False, True, 0, 0, "nao", "imp")}
    assert {r.case_id for r in reached_cases(before, sources, changes).collect()} == {"a", "b", "c", "d"}


def test_row_with_the_restriction_represents_the_case(spark, sources):
    older, newer = list(case("x", "1", day(3, 1))), list(case("x", "9", day(3, 2)))
    older[3], newer[3], older[9] = day(3, 3), day(3, 9), "Next"  # seller 9 has no restriction
    fact = build_case_fact(Sources(spark.createDataFrame([older, newer], CASES), sources.restrictions, sources.case_links, sources.complaints))
    assert [(r.customer_id, r.resolution, r.rule_name) for r in fact.collect()] == [("1", "Outros", "r1")]


def test_extra_columns_pass_through_beside_the_facts_own(spark, sources):
    cases = sources.cases.withColumn("month", F.lit("m")).withColumn("status", F.lit("s")).withColumn("note", F.lit("n"))
    complaints = sources.complaints.withColumn("card", F.lit("k")).withColumn("note", F.lit("c"))
    row = build_case_fact(Sources(cases, sources.restrictions, sources.case_links, complaints)).where("case_id = 'c'").first()
    assert (row.month, row.status, row.card, row.note) == (2, "Encerrada procedente", "Cartao verde", "n")
    assert (row.case_month, row.case_status, row.complaint_card, row.complaint_note) == ("m", "s", "k", "c")


def test_mistyped_columns_are_reported(spark, sources):
    tables = sources.as_dict() | {"cases": sources.cases.withColumn("created_at", F.col("created_at").cast("timestamp"))}
    assert [r.column_name for r in validate_columns(tables, spark).where("present AND NOT type_ok").collect()] == ["created_at"]


def test_pairs_inside_windows_of_one_seller(spark):
    hour = lambda h: dt.datetime(2026, 1, 1) + dt.timedelta(hours=h)
    pairs = [("x" if i % 9 else "y", hour(i * 37 % 150), hour(i * 37 % 150 + 1 + i * 11 % 60)) for i in range(120)]
    windows = [(f"c{i}", "xyz"[i % 7 % 3], hour(i * 13 % 90), hour(i * 13 % 90 + 1 + i * 17 % 120)) for i in range(100)]
    found = pairs_inside(spark.createDataFrame(windows, "case_id string, customer_id string, restricted_at timestamp_ntz, created_at timestamp_ntz"),
                         spark.createDataFrame(pairs, "customer_id string, _a timestamp_ntz, _b timestamp_ntz"))
    got = {r.case_id: r._pairs for r in found.collect()}
    assert {c: got.get(c, 0) for c, *_ in windows} == {c: sum(k == s and low < a and b < up for k, a, b in pairs) for c, s, low, up in windows}


def test_each_series_can_be_sliced(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for series in ("subtypes", "teams", "cards_lifted", "cards_kept"):
        rows = jobs.series_slice(spark, folder, series).collect()
        label = rows[0].label
        assert {r.label for r in jobs.series_slice(spark, folder, series, label).collect()} == {label} and len(rows) % 5 == 0
    with pytest.raises(ValueError, match="unknown series"):
        jobs.series_slice(spark, folder, "colours")
