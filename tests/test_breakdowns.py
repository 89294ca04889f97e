"""Audits, breakdowns and the message archive on hand-made rows."""

import datetime as dt

from caselens import config as C
from caselens.operators import kpis as K
from caselens.operators.audits import complaint_match_audit, seller_contact_history
from caselens.operators.lists import archive_page, numbered, store_archive

D = dt.datetime(2026, 1, 5)


def test_every_case_and_complaint_has_one_outcome(spark):
    cases = spark.createDataFrame([("m",), ("m",), ("c",), ("i",), ("n",)], "case_id string")
    links = spark.createDataFrame([("m", None), ("m", 1), ("m", 1), ("c", 0), ("i", None), ("gone", 2)], "case_id string, external_id long")
    complaints = spark.createDataFrame([(1,), (1,), (2,), (3,)], "external_id long")
    got = {(r.side, r.outcome): (r.n, r.pct) for r in complaint_match_audit(cases, cases, links, complaints).collect()}
    assert got == {("case", "matched"): (1, 25.0), ("case", "no_complaint"): (1, 25.0), ("case", "no_id"): (1, 25.0), ("case", "no_link"): (1, 25.0),
                   ("complaint", "linked"): (1, 33.3), ("complaint", "unlinked"): (2, 66.7)}
    empty = complaint_match_audit(cases.limit(0), cases, links, complaints.limit(0)).collect()
    assert len(empty) == 6 and all((r.n, r.pct) == (0, None) for r in empty)


def test_padded_and_odd_seller_ids(spark):
    cases = spark.createDataFrame([("1", "00123", D), ("1", "00123", D), ("2", "x1", D), ("3", None, D), ("4", "5", None)], "case_id string, customer_id string, created_at timestamp_ntz")
    restrictions = spark.createDataFrame([(123, D), (123, D), (123, D + dt.timedelta(days=1)), (None, D)], "user_id long, restricted_at timestamp_ntz")
    got = {(r.seller, r.day.day): (r.cases, r.restrictions) for r in seller_contact_history(cases, restrictions).collect()}
    assert got == {("00123", 5): (1, 2), ("00123", 6): (0, 1), ("123", 5): (0, 2), ("123", 6): (0, 1), ("x1", 5): (1, 0)}


def test_grid_rows_equal_the_kpis_of_their_months(spark):
    series = spark.createDataFrame([("Sem", 1, 4), ("Retirou", 2, 3), ("Manteve", 4, 5)], "resolution_key string, month int, cases long")
    verdicts = spark.createDataFrame([("imp", 1, 4), ("nao", 2, 3), ("proc", 4, 5)], "verdict string, month int, cases long")
    detail = spark.createDataFrame([(1, 2, 3)], "inconclusive long, cancelled long, unregulated long")
    got = {r.months: tuple(r)[1:] for r in K.kpi_grid(series, verdicts, detail, C.MONTH_SELECTIONS).collect()}
    assert list(map(K.months_text, C.MONTH_SELECTIONS)) == ["1,2,3,4,5", "1,2,3", "4,5", "1", "2", "3", "4", "5"] and len(got) == 8
    for months in C.MONTH_SELECTIONS:
        want = tuple(K.case_kpis(series, months).first())[1:] + tuple(K.verdict_kpis(verdicts, detail, months).first())[1:]
        assert got[K.months_text(months)] == want


def test_archive_is_numbered_across_partitions(spark, tmp_path):
    rows = [(D.date() - dt.timedelta(days=i % 9), str(i), f"c{i % 50:02}", f"line {i}\r\nend") for i in range(400)] + [(D.date(), "1", "c", "same")] * 3
    fact = spark.createDataFrame(rows + [(D.date(), "1", "c", "")], "created_date date, customer_id string, case_id string, complaint_text string").repartition(5)
    path = store_archive(fact, str(tmp_path / "archive"))
    got = spark.read.parquet(path).orderBy("position").collect()
    want = sorted(rows, key=lambda r: (-r[0].toordinal(), r[2], r[3]))
    assert [(r.position, r.seller, r.case_id, r.message) for r in got] == [(i + 1, r[1], r[2], r[3].replace("\r", "").replace("\n", " ")) for i, r in enumerate(want)]
    assert [r.position for r in archive_page(spark, path, 27).collect()] == list(range(391, 404)) and numbered(fact.limit(0), ["case_id"]).count() == 0
