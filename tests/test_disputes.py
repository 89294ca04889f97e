"""Disputes and complaint risk against brute force and held-out outcomes, on rows made up for the tests and the smallest tables."""

import collections
import math
import random

import pytest
from pyspark.sql import functions as F

from caselens import jobs
from caselens.operators.disputes import dispute_groups
from caselens.operators.risk import decided_and_open, fit_upheld, open_complaint_risk, upheld_chance
from helpers import bag, verdict_of

CASES, LINKS = "case_id string, customer_id string", "case_id string, external_id long"
COMPLAINTS = "external_id long, status string"


def expected(cases, links, complaints):
    """Disputes by spreading the smallest case id over shared complaints until nothing changes."""
    known, lowest = {e for e, _ in complaints}, {c: c for c, _ in cases if c is not None}
    links = {(c, e) for c, e in links if c in lowest and e in known and e is not None}
    by_complaint = collections.defaultdict(set)
    for c, e in links:
        by_complaint[e].add(c)
    changed = True
    while changed:
        changed = False
        for group in by_complaint.values():
            low = min(lowest[c] for c in group)
            changed |= any(lowest[c] != low for c in group)
            lowest.update(dict.fromkeys(group, low))
    rows = []
    facts = {d: (set(), set(), set(), set()) for d in lowest.values()}
    for c, seller in cases:
        if c is not None:
            facts[lowest[c]][0].add(c)
            facts[lowest[c]][2].update({seller} - {None})
    for c, e in links:
        facts[lowest[c]][1].add(e)
        facts[lowest[c]][3].update(verdict_of(s) for x, s in complaints if x == e)
    for c, d in lowest.items():
        n, e, s, v = facts[d]
        rows.append((c, d, len(n), len(e), len(s), ",".join(sorted(v)) or "nao"))
    return rows


def test_disputes_of_chains_hubs_and_odd_rows(spark):
    rng = random.Random(4)
    order = rng.sample(range(1000, 1060), 60)  # a chain in random order of ids
    cases = [(f"c{n}", str(n % 7)) for n in order] + [(f"h{n}", None) for n in range(40)] + [("alone", "9"), ("alone", "09"), (None, "1"), ("alone", "9")]
    links = [(f"c{n}", i + step) for i, n in enumerate(order) for step in (0, 1)] + [(f"h{n}", 500) for n in range(40)]
    links += [("h3", 501), ("alone", 999), ("unknown", 500), ("unknown", 3), (None, 500), ("h1", None)] + links[:5]
    complaints = [(i, "Encerrada: procedente" if i % 2 else "Improcedente") for i in range(62)] + [(500, None), (500, "Encerrada"), (501, "Encerrada"), (None, None)]
    frames = [spark.createDataFrame(rows, schema) for rows, schema in ((cases, CASES), (links, LINKS), (complaints, COMPLAINTS))]
    assert bag(dispute_groups(*frames).collect()) == bag(expected(cases, links, complaints))
    assert dispute_groups(*[f.limit(0) for f in frames]).count() == 0
    assert {tuple(r)[2:] for r in dispute_groups(frames[0], frames[1].limit(0), frames[2]).where("case_id = 'alone'").collect()} == {(1, 0, 2, "nao")}


def test_disputes_of_the_tables(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{path}/{name}.parquet").select(*columns).collect()]
    links = [tuple(r) for r in jobs.clean_links(spark.read.parquet(f"{path}/case_links.parquet")).collect()]
    want = expected(read("cases", "case_id", "customer_id"), links, read("complaints", "external_id", "status"))
    assert bag(jobs.dispute_groups(spark, path).collect()) == bag(want)


def test_risk_learns_from_words_and_keeps_test_rows_out(spark):
    rng = random.Random(1)
    rows = []
    for i in range(1500):
        upheld = rng.random() < 0.5
        text = " ".join(rng.choices(["conta", "envio", "taxa", "dinheiro"], k=4) + ["fraude" if upheld == (rng.random() < 0.9) else "atraso"])
        rows.append((i, f"2026-0{1 + i % 9}-03", "Encerrada: procedente" if upheld else "Encerrada: improcedente", text))
    rows += [(2001, "2026-01-01", None, "fraude"), (2002, "2026-01-01", None, "Atraso!"), (2003, None, None, None), (2004, None, None, ""),
             (2005, "2026-01-01", "Cancelada", "fraude"), (1, "2025-01-01", None, "older"), (None, None, None, None)]
    made = spark.createDataFrame(rows, "external_id long, day string, status string, complaint_text string")
    complaints = made.select("external_id", F.col("day").cast("timestamp_ntz").alias("received_at"), "status", "complaint_text")
    got = {r.external_id: (r.split, r.upheld_score) for r in open_complaint_risk(complaints).collect()}
    assert len(got) == 1504 and all(0 < score < 1 for _, score in got.values())
    assert {i for i, (split, _) in got.items() if split == "open"} == {2001, 2002, 2003, 2004}
    assert {i for i, (split, _) in got.items() if split == "test"} == set(range(0, 1500, 5))
    assert got[2001][1] > 0.7 > 0.3 > got[2002][1] and got[2003][1] == got[2004][1]
    loss = [-math.log(got[i][1] if rows[i][2].endswith(": procedente") else 1 - got[i][1]) for i in range(0, 1500, 5)]
    assert sum(loss) / len(loss) < 0.45


def test_risk_without_decided_complaints(spark):
    schema = "external_id long, received_at timestamp_ntz, status string, complaint_text string"
    rows = decided_and_open(spark.createDataFrame([(1, None, None, "texto")], schema))
    assert [r.upheld_score for r in upheld_chance(fit_upheld(rows.where("split = 'train'")), rows).collect()] == [pytest.approx(0.5)]
    assert open_complaint_risk(spark.createDataFrame([], schema)).count() == 0
