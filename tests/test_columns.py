"""Boundary values of the column expressions, on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caselens.functions import columns as X


def one(spark, expr, *values, schema=None):
    df = spark.createDataFrame([(v,) for v in values], schema or "v string")
    return [r[0] for r in df.select(expr).collect()]


@pytest.mark.parametrize("start,end,label", [
    ("2026-01-05", "2026-01-02", "-3 dias"),
    ("2026-01-01", "2026-01-30", "29 dias"),
    ("2026-01-01", "2026-01-31", "0 meses"),
    ("2026-01-30", "2026-03-01", "2 meses"),
    ("2024-01-01", "2024-12-31", "0 anos"),
    ("2024-12-31", "2026-01-01", "2 anos"),
])
def test_elapsed_label(spark, start, end, label):
    df = spark.createDataFrame([(dt.date.fromisoformat(start), dt.date.fromisoformat(end))], "s date, e date")
    assert df.select(X.elapsed_label("e", "s")).first()[0] == label


def test_elapsed_label_missing_start(spark):
    df = spark.createDataFrame([(None, dt.date(2026, 1, 1))], "s date, e date")
    assert df.select(X.elapsed_label("e", "s", missing="Outros")).first()[0] == "Outros"
    assert df.select(X.elapsed_label("e", "s")).first()[0] is None


def test_sla_band(spark):
    got = one(spark, X.sla_band(F.col("v")), None, 0, 1, 3, 4, 5, 6, 7, -1, schema="v int")
    assert got == ["mais de 6 dias", "mais de 6 dias", "1 a 3 dias", "1 a 3 dias", "3 a 5 dias", "3 a 5 dias",
                   "mais de 6 dias", "mais de 6 dias", "menos de 0 dias"]


def test_risk_card_and_key(spark):
    cards = one(spark, X.risk_card(F.col("v")), "2", "4", None, "04", "1", "3")
    assert cards == ["Cartao amarelo", "4", None, "4", "Cartao verde", "Cartao vermelho"]
    keys = one(spark, X.card_key(X.risk_card(F.col("v"))), "2", "4", None, "3")
    assert keys == ["amarelo", "nulo", "nulo", "vermelho"]
    with pytest.raises(Exception, match="risk_level is not an integer"):
        one(spark, X.risk_card(F.col("v")), "x1")


def test_resolution(spark):
    assert one(spark, X.resolution_label(F.col("v")), "Accept", "accept", None, "Deactive", "Next", "") == [
        "Retirou", "Sem analise", "Sem analise", "Manteve", "Outros", "Sem analise"]
    assert one(spark, X.resolution_key(F.col("v")), "Manteve cartao", "RETIROU", "Outros", "Sem analise") == [
        "Manteve", "Retirou", "Outros", "Sem"]


def test_verdict_and_detail(spark):
    statuses = ("Encerrada: reclamação não regulada", "Procedente", "Encerrada: reclamação regulada improcedente",
                "Cancelada", "Encerrada: não conclusiva", None, "  encerrada: reclamacao regulada procedente")
    assert one(spark, X.verdict_class(F.col("v")), *statuses) == ["out", "proc", "imp", "nao", "out", "nao", "proc"]
    assert one(spark, X.status_detail(F.col("v")), *statuses) == [
        "unregulated", None, None, "cancelled", "inconclusive", None, None]
    # A bare 'Procedente' is upheld but not analysed in the prior-year headline rule.
    assert one(spark, X.is_upheld(F.col("v")), "Procedente") == [True]
    assert one(spark, X.is_analysed_baseline(F.col("v")), "Procedente") == [False]


def test_first_external_id(spark):
    df = spark.createDataFrame([(["[700]", "[9]"],), (["[0]"],), (["[[123]]"],), (["n/a"],), ([],), (None,),
                                ([" [42] "],), (["12", "junk"],), ([None],)], "v array<string>")
    assert [r[0] for r in df.select(X.first_external_id("v")).collect()] == [700, 0, 123, None, None, None, 42, 12, None]


def test_text_preview(spark):
    # Made-up text for the test.
    text = "a\r\nb\nc" + "x" * 300
    got = one(spark, X.text_preview(F.col("v"), 280), text)[0]
    assert got == ("a\r\nb\nc" + "x" * 300)[:280].replace("\n", " ").replace("\r", "")
    assert one(spark, X.short_id(F.col("v")), "0123456789abcdefXYZ") == ["0123456789abcdef..."]


def test_percentages(spark):
    df = spark.createDataFrame([(1, 16), (0, 0), (3, 2000)], "n long, d long")
    rows = df.select(X.percent("n", "d"), X.percent("n", "d", on_zero=0), X.percent_half_even("n", "d")).collect()
    assert rows[0] == (6.3, 6.3, 6.2)
    assert rows[1] == (None, 0.0, 0.0)


def test_changes(spark):
    df = spark.createDataFrame([(12.0, 10.0), (10.0, 10.0), (5.0, 0.0), (9.0, 10.0)], "c double, b double")
    rows = df.select(X.percent_change("c", "b"), X.direction("c", "b"), X.point_change("c", "b")).collect()
    assert [r[0] for r in rows] == ["+20.0%", "+0.0%", "n/d", "-10.0%"]
    assert [r[1] for r in rows] == ["up", "up", "up", "dn"]
    assert [r[2] for r in rows] == ["+2.0 p.p.", "+0.0 p.p.", "n/d", "-1.0 p.p."]


def test_small_decline_has_a_sign(spark):
    df = spark.createDataFrame([(9999, 10000), (0, 0), (8, 10)], "c long, b long")
    assert [r[0] for r in df.select(X.percent_change("c", "b")).collect()] == ["+0.0%", "n/d", "-20.0%"]


def test_digits_end_with_the_text(spark):
    df = spark.createDataFrame([("123",), ("123\n",)], "c string")
    assert [r[0] for r in df.select(X.is_ascii_digits("c")).collect()] == [True, False]
