"""Filters, series and paging on small frames built here."""

from caselens import config as C
from caselens.operators import kpis as K
from caselens.operators import metrics as M
from caselens.operators import series as S
from caselens.operators.filters import filter_case_scope, slice_series
from caselens.operators.lists import message_page


def test_subtype_allow_list_is_whole_strings(spark):
    scope = C.CaseScope(case_type="t", channel="c", subtypes=("a", "a,b"))
    df = spark.createDataFrame([("t", "c", "a,b", None, None), ("t", "c", "b,a", None, None),
                                ("t", "c", "a", "INCORRECT", None), ("t", "c", "a", None, "x")],
                               "case_type string, channel string, subtype string, routing string, reason string")
    kept = filter_case_scope(df, C.CaseScope(case_type="t", channel="c", subtypes=scope.subtypes,
                                             excluded=(("routing", "INCORRECT"),)))
    assert sorted(r.subtype for r in kept.collect()) == ["a", "a,b"]


def test_topics_multi_label(spark):
    # Made-up complaint text for the test.
    fact = spark.createDataFrame([("k1", "SALDO retido, sem explicação"), ("k2", None), ("k3", "")],
                                 "case_id string, complaint_text string")
    got = sorted(tuple(r) for r in M.tag_topics(fact).collect())
    assert got == [("k1", "Falta de justificativa"), ("k1", "Saldo / valores retidos")]


def infraction_counts(spark):
    rows = [(1, "Outros", 100)] + [(1, f"L{i:02d}", 12 - i) for i in range(1, 12)]
    return spark.createDataFrame(rows, "month int, infraction string, cases long")


def test_top_series_replace_and_merge(spark):
    counts = infraction_counts(spark)
    replace = {(r.label, r.month): r.cases for r in S.infraction_top_series(counts).collect()}
    merge = {(r.label, r.month): r.cases for r in S.infraction_top_series(counts, on_collision="merge").collect()}
    assert replace[("Outros", 1)] == 1 + 2       # the two smallest labels; its own 100 are lost
    assert merge[("Outros", 1)] == 103
    assert len({k[0] for k in replace}) == 10     # nine named labels and the remainder
    assert replace[("Outros", 2)] == 0


def test_dense_series_zero_fill(spark):
    counts = spark.createDataFrame([(1, "imp", 3), (7, "imp", 9), (2, "x", 1)], "month int, verdict string, cases long")
    dense = {(r.verdict, r.month): r.cases for r in S.verdict_series(counts).collect()}
    assert len(dense) == 20 and dense[("imp", 1)] == 3 and dense[("proc", 3)] == 0


def test_empty_month_shares(spark):
    counts = spark.createDataFrame([(1, "imp", 1), (1, "nao", 15)], "month int, verdict string, cases long")
    mix = {r.month: r for r in K.verdict_mix(counts).collect()}
    cover = {r.month: r for r in K.analysis_coverage(counts).collect()}
    assert mix[2].imp_pct is None and cover[2].analysed_pct == 0.0
    assert cover[1].analysed_pct == 6.3 and mix[1].imp_pct == 100.0


def test_upheld_rate_rounds_half_even(spark):
    counts = spark.createDataFrame([(1, "proc", 1), (1, "imp", 15)], "month int, verdict string, cases long")
    base = spark.createDataFrame([(5, 0, 0)], "total long, analysed long, upheld long")
    rates = {r.period: r for r in K.upheld_rate(counts, base).collect()}
    assert rates["current"].rate == 6.2 and rates["baseline"].rate == 0.0


def test_slice_series(spark):
    series = spark.createDataFrame([("a", 1, 1), ("b", 1, 2)], "label string, month int, cases long")
    assert [r.label for r in slice_series(series, "a").collect()] == ["a"]
    assert len(slice_series(series, "zzz").collect()) == 2
    assert len(slice_series(series, "").collect()) == 2


def test_message_page_clamps(spark):
    msgs = spark.createDataFrame([(i, "s", f"case{i:020d}", "m") for i in range(1, 32)],
                                 "rank int, seller string, case_id string, message string")
    page = message_page(msgs, page=9).collect()
    assert [r.position for r in page] == [31] and page[0].page == 3 and page[0].n == 31
    empty = message_page(msgs, query="nothing-matches").collect()
    assert empty == []
