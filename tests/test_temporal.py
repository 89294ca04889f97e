"""The bucketed sweeps against brute force on random histories with one hot key,
ties, equal times and times spread over many days."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from caselens.operators.temporal import asof_latest, count_before

BASE = dt.datetime(2025, 1, 1)


def history(seed):
    rnd = random.Random(seed)
    keys = [1] * 60 + list(range(2, 12)) * 3 + [None]          # key 1 is hot
    def t():
        return BASE + dt.timedelta(hours=rnd.choice([0, 0, 6, 24, 25, 48, 200, 1000]) + rnd.randrange(0, 3))
    points = [(k, t(), i) for i, k in enumerate(rnd.choices(keys, k=120))]
    points += [(1, points[0][1], 9999)]                        # same instant as another point
    queries = [(f"q{i}", k, t()) for i, k in enumerate(rnd.choices(keys, k=80))] + [("qnull", 1, None)]
    return points, queries


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_asof_matches_brute_force(spark, seed):
    points, queries = history(seed)
    p = spark.createDataFrame(points, "k long, t timestamp_ntz, id long")
    q = spark.createDataFrame(queries, "qid string, k long, t timestamp_ntz")
    for inclusive in (True, False):
        got = {r.qid: (None if r._best is None else r._best.id) for r in asof_latest(
            q, p, query_key=F.col("k"), query_time=F.col("t"), point_key=F.col("k"), point_time=F.col("t"),
            value=F.struct("t", "id"), inclusive=inclusive).collect()}
        want = {}
        for qid, k, t in queries:
            cands = [(pt, pid) for pk, pt, pid in points
                     if k is not None and t is not None and pk == k and (pt <= t if inclusive else pt < t)]
            want[qid] = max(cands)[1] if cands else None
        assert got == want


@pytest.mark.parametrize("seed", [4, 5])
def test_count_before_matches_brute_force(spark, seed):
    points, queries = history(seed)
    p = spark.createDataFrame(points, "k long, t timestamp_ntz, id long")
    rows = [(qid, k, t, inc) for qid, k, t in queries for inc in (True, False)]
    q = spark.createDataFrame(rows, "qid string, k long, t timestamp_ntz, inc boolean")
    got = {(r.qid, r.inc): r._rank for r in count_before(
        q, p, query_key=F.col("k"), query_time=F.col("t"), inclusive=F.col("inc"),
        point_key=F.col("k"), point_time=F.col("t")).collect()}
    want = {(qid, inc): sum(1 for pk, pt, _ in points if k is not None and t is not None and pk == k
                            and (pt <= t if inc else pt < t)) for qid, k, t, inc in rows}
    assert got == want


def test_bucket_width_does_not_change_results(spark):
    points, queries = history(7)
    p = spark.createDataFrame(points, "k long, t timestamp_ntz, id long")
    q = spark.createDataFrame(queries, "qid string, k long, t timestamp_ntz")

    def run(bucket):
        return sorted((r.qid, None if r._best is None else r._best.id) for r in asof_latest(
            q, p, query_key=F.col("k"), query_time=F.col("t"), point_key=F.col("k"), point_time=F.col("t"),
            value=F.struct("t", "id"), bucket=bucket).collect())

    assert run(lambda c: F.to_date(c)) == run(lambda c: F.date_trunc("hour", c)) == run(lambda c: F.lit(0))
