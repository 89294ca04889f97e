"""Ranking all documents for each of a set of search items, by the rare terms they share.

A term weighs more the fewer documents hold it, and counts more the more often it occurs in a short
document.  Scores are whole numbers, so they don't depend on the order of addition.

Terms are dealt to owners by weight.  The items visit the owners one after the other, in bundles that carry the
scores found so far; each owner adds what its terms contribute.  The heaviest terms come first:
soon most documents can't reach the best ones any more and leave the bundle.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselens.llm.storage import stage
from caselens.llm.tokens import text_slices

OWNERS = 4
SHARD_POSTINGS = 1_000_000
BLOCK_ITEMS = 1_000

# Terms are runs of ASCII letters, digits and characters beyond ASCII; only A-Z are lower-cased.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

_BUNDLE = "block int, shard int, item long, terms array<struct<owner:int,term:long,times:long,most:long>>, docs array<long>, ids array<long>, scores array<long>"


def text_terms(rows: DataFrame) -> DataFrame:
    """(row, id, text) -> (row, id, size, term, times): how often each term occurs in the text of ``size`` terms.

    A text with terms also has a row for the empty term, once; one without terms, or NULL, has no row.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch["text"]):
                found = [(t or b"").translate(_FOLD).split() for t in texts.cast(pa.binary()).to_pylist()]
                counts = [Counter(terms) | Counter([b""] if terms else []) for terms in found]
                sizes = np.fromiter(map(len, counts), np.int64, len(counts))
                owner = pa.array(at + np.repeat(np.arange(len(counts)), sizes))
                yield pa.RecordBatch.from_arrays([
                    batch["row"].take(owner), batch["id"].take(owner), pa.array(np.repeat(np.fromiter(map(len, found), np.int64, len(found)), sizes)),
                    pa.array([t for c in counts for t in c], pa.binary()).cast(pa.string()), pa.array([n for c in counts for n in c.values()], pa.int64())],
                    ["row", "id", "size", "term", "times"])

    return rows.mapInArrow(split, "row long, id long, size long, term string, times long")


def _numbered(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every row with an id, under a number of its own: ids may repeat."""
    return (df.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .where("id IS NOT NULL"))


def _visit(owner: int, most: int):
    """The stop of one (block, shard)'s bundles at an owner: adds the contributions of its terms."""
    last = owner == OWNERS - 1

    def serve(bundles: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        postings = postings.sort_values("term", kind="stable")
        gains, carried = postings["gain"].to_numpy(), np.concatenate([np.zeros(0, np.int64), *bundles["docs"]])
        docs, first, place = np.unique(np.concatenate([postings["doc"], carried]), return_index=True, return_inverse=True)
        ids = np.concatenate([postings["id"], *bundles["ids"]])[first]
        numbers, at, out = postings["term"].to_numpy(), len(postings), []
        for terms, own in zip(bundles["terms"], bundles["scores"]):
            score = np.zeros(len(docs), np.int64)
            entered = np.zeros(len(docs), bool)
            score[place[at:at + len(own)]], entered[place[at:at + len(own)]] = own, True
            at += len(own)
            # What the terms so far and from here on can add at most decides whether a new document still has a chance.
            reached = np.partition(own, -most)[-most] if len(own) >= most else 0
            if sum(t["times"] * t["most"] for t in terms if t["owner"] >= owner) >= reached:
                entered[:] = True
            for term in terms:
                if term["owner"] == owner:
                    a, b = np.searchsorted(numbers, [term["term"], term["term"] + 1])
                    score[place[a:b]] += term["times"] * gains[a:b]
            stay = np.flatnonzero(entered & (score > 0))
            if len(stay) > most:
                rest = sum(t["times"] * t["most"] for t in terms if t["owner"] > owner)
                stay = stay[score[stay] + rest >= np.partition(score[stay], -most)[-most]]
            if last:
                stay = stay[np.lexsort((docs[stay], ids[stay], -score[stay]))[:most]]
            out.append((docs[stay], ids[stay], score[stay]))
        return bundles.assign(docs=[o[0] for o in out], ids=[o[1] for o in out], scores=[o[2] for o in out])

    return serve


def best_documents(docs: DataFrame, items: DataFrame, most: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``most`` highest-scoring documents of every item: (item_id, rank, doc_id, score), equal scores by ascending id.

    With N documents that have terms, L terms in them, n in one document and df documents that hold a term, its weight w is
    floor(1000 ln((2N+2) / (2df+1))).  A term that occurs tf times adds w * (10^9 tf div (1000 tf + 12 m)), where
    m = 75 + 25nN div L, once for each time the item has it.  Only scores above 0 count.

    Rows without an id are left out.  Rows that share an id are documents, or items, of their own.  Empty and NULL texts match nothing.
    """
    wanted = stage(text_terms(_numbered(items, item_col, item_text_col)), "item-terms")
    blocks = max(1, math.ceil(wanted.where("term = ''").count() / BLOCK_ITEMS))
    # The empty term stays: its rows tell the size of every document.
    # Stored, the terms have a known size: Spark sends them to the documents if they are few, and deals both by term if not.
    asked = stage(wanted.select("term").union(docs.sparkSession.createDataFrame([("",)], "term string")).distinct(), "asked-terms")
    found = stage(text_terms(_numbered(docs, id_col, text_col)).join(asked, "term", "left_semi"), "postings")
    everything = found.where("term = ''").agg(F.count("*"), F.sum("size")).first()
    n_docs, n_terms = everything[0], everything[1] or 1
    postings = found.where("term <> ''").withColumn(
        "part", F.expr(f"(1000000000 * times) div (1000 * times + 12 * (75 + (25 * size * {n_docs}L) div {n_terms}L))"))

    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1))).cast("long")
    heaviest = max(1, math.floor(1000 * math.log((2 * n_docs + 2) / 3)))
    owner = F.greatest(F.lit(0), F.least(F.lit(OWNERS - 1), F.floor(OWNERS * (1 - F.col("weight") / heaviest)))).cast("int")
    terms = stage(postings.groupBy("term").agg(F.count("*").alias("df"), F.max("part").alias("part")).withColumn("weight", weight).where("weight > 0")
                  .select(F.col("term").alias("word"), F.monotonically_increasing_id().alias("term"), "weight", owner.alias("owner"),
                          (F.col("weight") * F.col("part")).alias("most")), "terms")

    shards = max(1, math.ceil(postings.count() / SHARD_POSTINGS))
    block: Column = F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("block")
    visits = wanted.join(terms, wanted["term"] == terms["word"]).select(block, "row", "id", terms["term"], "times", "owner", "most")
    none = F.array().cast("array<long>")
    bundles = (visits.groupBy("block", F.col("row").alias("item")).agg(F.collect_list(F.struct("owner", "term", "times", "most")).alias("terms"))
               .select("block", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "item", "terms",
                       none.alias("docs"), none.alias("ids"), none.alias("scores")))
    shared = visits.select("block", "term").distinct().join(terms, "term")
    gains = (postings.withColumnRenamed("term", "word").join(shared, "word")
             .select(F.col("block").alias("block"), F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard"), "owner", "term",
                     F.col("row").alias("doc"), "id", (F.col("weight") * F.col("part")).alias("gain")))
    for number in range(OWNERS):
        own = gains.where(F.col("owner") == number).drop("owner")
        bundles = bundles.groupBy("block", "shard").cogroup(own.groupBy("block", "shard")).applyInPandas(_visit(number, most), _BUNDLE)

    hits = bundles.select("item", F.explode(F.arrays_zip("docs", "ids", "scores")).alias("hit")).select("item", "hit.*")
    order = Window.partitionBy("item").orderBy(F.desc("scores"), "ids", "docs")
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    names = wanted.where("term = ''").select(F.col("row").alias("item"), F.col("id").alias("item_id"))
    return ranked.join(names, "item").select("item_id", "rank", F.col("ids").alias("doc_id"), F.col("scores").alias("score"))
