"""A hand-made case history that exercises every rule of the context joins."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from caselens.plans.fact import build_case_fact, report_columns
from caselens.sources.tables import Sources

IN_TYPE, IN_CHANNEL, IN_SUB = "cc-commerce", "casos_especiais_bacen", "fraud_seller_user"

CASES = T.StructType([T.StructField(n, t) for n, t in [
    ("case_id", T.StringType()), ("customer_id", T.StringType()), ("created_at", T.TimestampNTZType()),
    ("updated_at", T.TimestampNTZType()), ("case_type", T.StringType()), ("channel", T.StringType()),
    ("subtype", T.StringType()), ("routing", T.StringType()), ("reason", T.StringType()),
    ("resolution_code", T.StringType())]])
RESTRICTIONS = T.StructType([T.StructField(n, t) for n, t in [
    ("restriction_key", T.LongType()), ("user_id", T.LongType()), ("restricted_at", T.TimestampNTZType()),
    ("infraction_type", T.StringType()), ("rule_name", T.StringType()), ("risk_level", T.StringType())]])
LINKS = T.StructType([T.StructField("case_id", T.StringType()),
                      T.StructField("external_ids", T.ArrayType(T.StringType()))])
COMPLAINTS = T.StructType([T.StructField(n, t) for n, t in [
    ("external_id", T.LongType()), ("received_at", T.TimestampNTZType()), ("status", T.StringType()),
    ("complaint_text", T.StringType()), ("improvement_text", T.StringType())]])


def day(m, d):
    return dt.datetime(2026, m, d)


def case(cid, cust, created, scope=True):
    return (cid, cust, created, None, IN_TYPE if scope else "cc-payments", IN_CHANNEL, IN_SUB, None, None, "Accept")


@pytest.fixture(scope="module")
def fact(spark):
    cases = [
        case("c1", "1", day(1, 20)),
        case("c2", "2", day(2, 10)),
        case("c2", "2", day(2, 10)),            # repeated case row collapses
        case("c3", "3", day(3, 5)),
        case("c4", "4", day(6, 1)),             # only a later restriction; month outside January-May
        case("h1", "1", day(1, 10), False),     # on the lower bound: not counted
        case("h2", "1", day(1, 12), False),     # counted
        case("h2", "1", day(1, 13), False),     # same id again: counted once
        case("h3", "1", day(1, 20), False),     # on the upper bound: not counted
        case("h4", "3", day(3, 1), False),      # seller without restriction: no count
    ]
    restrictions = [
        (1, 1, day(1, 2), "CUENTA_LARANJA", "r1", "1"),
        (2, 1, day(1, 10), "CUENTA_LARANJA", "r2", "2"),
        (3, 1, day(1, 15), "OUT_OF_SCOPE", "r3", "3"),     # newer but out of scope
        (4, 2, day(2, 10), "FRAUDE_ETIQUETA", "r4", "3"),   # same instant as the case: inclusive
        (5, 2, day(2, 10), "FRAUDE_ETIQUETA", "r5", "4"),   # tie at that instant: larger key wins
        (6, 4, day(6, 2), "FRAUDE_ETIQUETA", "r6", None),   # after the case: never chosen
    ]
    links = [("c1", ["[101]", "[999]"]), ("c2", ["102"]), ("c2", ["102"]), ("c3", []), ("c4", ["n/a"])]
    complaints = [
        (101, day(1, 15), "Encerrada: reclamação regulada procedente", "t1", None),
        (102, day(2, 8), "Encerrada: reclamação regulada improcedente", "t2", None),
        (102, day(2, 12), "Cancelada", "t3", None),
        (999, day(1, 1), "Pendente", "t4", None),
    ]
    src = Sources(spark.createDataFrame(cases, CASES), spark.createDataFrame(restrictions, RESTRICTIONS),
                  spark.createDataFrame(links, LINKS), spark.createDataFrame(complaints, COMPLAINTS))
    return build_case_fact(src).collect()


def test_expected_rows(fact):
    from caselens.functions.columns import verdict_class
    got = sorted((r.case_id, r.restriction_key, r.prior_contacts, r.status, r.days_to_regulator,
                  r.band_restriction_regulator, r.band_restriction_case, r.band_regulator_case) for r in fact)
    assert got == sorted([
        ("c1", 2, 1, "Encerrada: reclamação regulada procedente", 5, "3 a 5 dias", "mais de 6 dias", "3 a 5 dias"),
        ("c2", 5, 0, "Encerrada: reclamação regulada improcedente", 0, "menos de 0 dias", "mais de 6 dias",
         "1 a 3 dias"),
        ("c2", 5, 0, "Cancelada", 2, "1 a 3 dias", "mais de 6 dias", "menos de 0 dias"),
        ("c3", None, 0, "Nao analisado", None, "mais de 6 dias", "mais de 6 dias", "mais de 6 dias"),
        ("c4", None, 0, "Nao analisado", None, "mais de 6 dias", "mais de 6 dias", "mais de 6 dias"),
    ])
    assert verdict_class is not None


def test_labels(fact):
    by_case = {r.case_id: r for r in fact}
    assert by_case["c1"].card == "Cartao amarelo"
    assert by_case["c2"].card == "4"
    assert by_case["c3"].time_to_case == "Outros"
    assert by_case["c1"].time_to_case == "10 dias"
    assert by_case["c4"].month == 6
    assert by_case["c1"].resolution == "Retirou"
    assert by_case["c1"].case_age is None


def test_report_columns_are_first(spark, fact):
    from caselens.plans.fact import FACT_COLUMNS
    assert tuple(fact[0].asDict().keys())[:len(FACT_COLUMNS)] == FACT_COLUMNS


def test_junk_seller_id_stops_the_job(spark):
    src = Sources(spark.createDataFrame([case("x", "12a", day(1, 5))], CASES),
                  spark.createDataFrame([(1, 1, day(1, 2), "CUENTA_LARANJA", "r", "1")], RESTRICTIONS),
                  spark.createDataFrame([], LINKS), spark.createDataFrame([], COMPLAINTS))
    with pytest.raises(Exception, match="customer_id is not an integer"):
        report_columns(build_case_fact(src)).collect()
