"""Ranked search against scoring every document for every item, on made-up texts."""

import collections
import math
import re

import numpy as np
import pytest

from caselens.llm import ranked_search
from caselens.llm.ranked_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, rank int, id string", "item_id long, text string, term string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_scoring_everything(docs, items, most):
    counts = [(i, collections.Counter(terms(t))) for i, t, *_ in docs if i is not None and terms(t)]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    held = collections.Counter(t for _, c in counts for t in c)
    out = []
    for item, text, *_ in items:
        scores = []
        for doc, c in counts:
            m = 75 + 25 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            scores += [(-score, doc)] if score else []
        out += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most])]
    return sorted(out)


@pytest.mark.parametrize("shard_postings, block_items", [(1_000_000, 1_000), (300, 4)])
def test_ranks_equal_scoring_everything(spark, monkeypatch, shard_postings, block_items):
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", shard_postings)
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", block_items)
    rng = np.random.default_rng(8)
    words = np.array([f"w{i}" for i in range(60)] + ["Éa", "éa", "x-y", "W1", "the"])
    chance = 1 / np.arange(1, len(words) + 1)
    text = lambda n: " ".join(rng.choice(words, n, p=chance / chance.sum()))
    docs = [(i, text(rng.integers(1, 40)), 1, "x") for i in range(300)] + [(300, text(20_000), 1, "x"), (301, None, 1, "x"), (302, " -- ", 1, "x"), (None, "w1", 1, "x")]
    docs += [(400 + i, docs[0][1], 1, None) for i in range(30)] + [docs[7], docs[7]]  # ties and repeated rows
    items = [(i, text(rng.integers(1, 12)), "x") for i in range(15)] + [(20, None, "x"), (21, "", "x"), (22, "unseen", "x"), (23, docs[0][1], "x"), (24, "w1 w1 w1", "x")]
    got = best_documents(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS), most=7)
    assert sorted(map(tuple, got.collect())) == by_scoring_everything(docs, items, 7)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "some words", 1, "x")], DOCS), spark.createDataFrame([(1, "some words", "x")], ITEMS)
    assert best_documents(docs.limit(0), items).count() == best_documents(docs, items.limit(0)).count() == 0
