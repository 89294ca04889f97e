"""Passages that occur more than once: fixed blocks as anchors, extended to exact repeats."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_BYTES = 4 << 20
# Text whose hashes one bucket compares in memory, which takes about six times as much.
BUCKET_BYTES = 32 << 20
# An odd base has an inverse modulo 2**64, so windows at any place can be brought to one power.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n + 1, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class _Words:
    """The words of a group of documents as one stream of hashes."""

    def __init__(self, texts: list[str | None], hashed: bool = True):
        self.docs = [(t or "").encode().split() for t in texts]
        self.counts = np.fromiter(map(len, self.docs), np.int64, len(self.docs))
        self.starts = np.cumsum(self.counts) - self.counts
        n = int(self.counts.sum())
        if hashed:
            self.hashes = np.fromiter(map(xxhash.xxh64_intdigest, itertools.chain.from_iterable(self.docs)), np.uint64, n)
        self.place = np.arange(n) - np.repeat(self.starts, self.counts)
        self.left = np.repeat(self.counts, self.counts) - self.place  # words from here to the end of the document

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of each run of ``size`` words within one document."""
        n = len(self.hashes)
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.hashes * _powers(_BASE, n)[:n], dtype=np.uint64)))
        first = np.flatnonzero(self.left >= size)
        value = (total[first + size] - total[first]) * _powers(_INVERSE, n)[first]
        # Mix, so that any bits can choose a bucket.
        value ^= value >> np.uint64(32)
        value *= _MIX
        return first, value ^ (value >> np.uint64(29))


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> np.uint64(40)) % np.uint64(buckets)


def _by_bucket(hashes: np.ndarray, buckets: int, dtype: str) -> dict[int, bytes]:
    order = np.argsort(own := _bucket(hashes, buckets), kind="stable")
    cuts = np.searchsorted(own[order], np.arange(buckets + 1))
    kept = hashes[order].astype(dtype)
    return {b: kept[cuts[b]:cuts[b + 1]].tobytes() for b in range(buckets) if cuts[b] < cuts[b + 1]}


def _letters(g: int, lists: list[np.ndarray], buckets: int, dtype: str) -> pd.DataFrame:
    """What group ``g`` sends to each bucket of hashes."""
    lists = [_by_bucket(h, buckets, dtype) for h in lists] or [{}] * 4
    used = sorted(set().union(*lists))
    return pd.DataFrame({"g": g, "bucket": np.array(used, np.int64)} | {f"h{i}": [x.get(b, b"") for b in used] for i, x in enumerate(lists)})


_LETTER = "g long, bucket long, h0 binary, h1 binary, h2 binary, h3 binary"


def _repeated(letters: DataFrame, buckets: int, dtype: str) -> DataFrame:
    """Answers (g, bucket, hits): of the hashes that group g sent, those that occur twice or more.

    Letters hold the distinct hashes of a group in four lists: anchors found once and several
    times, then others found once and several times.  A hash counts only if it is an anchor somewhere.
    """
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, rows = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["bucket"] != bucket and rows:
                    yield from answer(rows)
                    rows = []
                bucket = row["bucket"]
                rows.append(row)
        if rows:
            yield from answer(rows)

    def answer(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        lists = [r[f"h{i}"] for r in rows for i in range(4)]
        sizes = np.fromiter(map(len, lists), np.int64, len(lists)) // np.dtype(dtype).itemsize
        flat = np.frombuffer(b"".join(lists), dtype)
        order = np.argsort(flat, kind="stable")
        ranked = flat[order]
        starts = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
        length = np.diff(np.append(starts, len(flat)))
        anchor = np.logical_or.reduceat(np.repeat(np.tile([True, True, False, False], len(rows)), sizes)[order], starts)
        several = np.logical_or.reduceat(np.repeat(np.tile([False, True, False, True], len(rows)), sizes)[order], starts)
        hit = np.empty(len(flat), bool)
        hit[order] = np.repeat(anchor & (several | (length > 1)), length)
        ends = np.cumsum(sizes.reshape(-1, 4).sum(axis=1)).tolist()
        found = [(r["g"], flat[a:b][hit[a:b]].tobytes()) for r, a, b in zip(rows, [0, *ends], ends)]
        found = [(g, h) for g, h in found if h]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([g for g, _ in found], pa.int64()), pa.array([rows[0]["bucket"]] * len(found), pa.int64()),
                                              pa.array([h for _, h in found], pa.binary())], ["g", "bucket", "hits"])

    return letters.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(meet, "g long, bucket long, hits binary")


def _split(hashes: np.ndarray, anchor: np.ndarray) -> list[np.ndarray]:
    """Distinct hashes: anchors once, anchors repeated, others once, others repeated."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    starts = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1]))) if len(ranked) else np.zeros(0, np.int64)
    several = np.diff(np.append(starts, len(ranked))) > 1
    anchored = np.logical_or.reduceat(anchor[order], starts) if len(starts) else np.zeros(0, bool)
    return [ranked[starts][a & s] for a in (anchored, ~anchored) for s in (~several, several)]


def _hit(hashes: np.ndarray, hits: pd.DataFrame, buckets: int, dtype: str) -> np.ndarray:
    """Which hashes the answers to this group hold."""
    found = np.zeros(len(hashes), bool)
    own = _bucket(hashes, buckets)
    order = np.argsort(own, kind="stable")
    for bucket, values in zip(hits["bucket"].tolist(), hits["hits"]):
        a, b = np.searchsorted(own, [bucket, bucket + 1], sorter=order)
        at = order[a:b]
        found[at] = np.isin(hashes[at].astype(dtype), np.frombuffer(values, dtype))
    return found


def repeated_passages(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text",
                      group_bytes: int = GROUP_BYTES) -> DataFrame:
    """(id, n_words, n_removed, kept_text), one row per row of ``docs``.

    A word is removed if it lies in ``window`` consecutive words of one document that also
    start anywhere else, in the same document or another; words are separated by ASCII white space.  NULL and empty texts have no words.

    Every document is cut into blocks of ``(window + 1) // 2`` words, and every repeated window holds
    at least one whole block of either place.  The first exchange therefore indexes the blocks
    and probes them with every run of that many words.  The second extends each hit: the windows that hold one are compared
    whole, by 64-bit hashes, and their union is the longest exact repeats.  Documents travel in
    groups of about ``group_bytes``, which send only distinct hashes, so neither a frequent
    passage nor many copies gather in one task.  Hashes meet in buckets, whose number grows with the text, so a
    task's memory doesn't.
    """
    block = (window + 1) // 2
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, math.ceil(size / group_bytes))
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / BUCKET_BYTES))
    groups = rows.withColumn("g", F.pmod(F.xxhash64("id", F.substring("text", 1, 64)), F.lit(count).cast("long")))

    def probe(docs: pd.DataFrame) -> pd.DataFrame:
        stream = _Words(docs["text"].tolist())
        first, value = stream.windows(block)
        return _letters(int(docs["g"].iloc[0]), _split(value, stream.place[first] % block == 0), buckets, "<u4")

    def extend(docs: pd.DataFrame, hits: pd.DataFrame) -> pd.DataFrame:
        if not len(hits):
            return _letters(0, [], buckets, "<u8")
        stream = _Words(docs["text"].tolist())
        first, value = stream.windows(block)
        seeds = np.zeros(len(stream.hashes) + 2, np.int64)
        seeds[first[_hit(value, hits, buckets, "<u4")] + 1] = 1
        seeds = np.cumsum(seeds)  # hits that begin before a word
        first, value = stream.windows(window)
        value = value[seeds[first + window - block + 1] > seeds[first]]
        return _letters(int(docs["g"].iloc[0]), _split(value, np.ones(len(value), bool)), buckets, "<u8")

    def cut(docs: pd.DataFrame, hits: pd.DataFrame) -> pd.DataFrame:
        texts = docs["text"].tolist()
        stream = _Words(texts, hashed=len(hits) > 0)
        edges = np.zeros(len(stream.place) + 1, np.int64)
        if len(hits):
            first, value = stream.windows(window)
            first = first[_hit(value, hits, buckets, "<u8")]
            np.add.at(edges, first, 1)
            np.add.at(edges, first + window, -1)
        kept = np.cumsum(edges[:-1]) == 0
        parts = np.split(kept, stream.starts[1:])
        return pd.DataFrame({"id": docs["id"], "n_words": stream.counts, "n_removed": [int(len(k) - k.sum()) for k in parts],
                             "kept_text": [b" ".join(itertools.compress(d, k.tolist())).decode() for d, k in zip(stream.docs, parts)]})

    by_group = groups.groupBy("g")
    anchors = _repeated(by_group.applyInPandas(probe, _LETTER), buckets, "<u4")
    repeats = _repeated(by_group.cogroup(anchors.groupBy("g")).applyInPandas(extend, _LETTER), buckets, "<u8")
    kind = rows.schema["id"].dataType.simpleString()
    return (by_group.cogroup(repeats.groupBy("g"))
            .applyInPandas(cut, f"id {kind}, n_words long, n_removed long, kept_text string").withColumnRenamed("id", id_col))
