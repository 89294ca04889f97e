"""Near-duplicate texts by SimHash: fingerprints, pigeonhole blocks and their components."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselens.llm.components import connected_components, merge_labels
from caselens.llm.storage import stage

SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, A-Z lower-cased; 0 without words.

    A text shorter than a shingle counts as one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1:].tolist())
    n, counts = 0, np.zeros(64, np.int64)
    while part := [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in itertools.islice(spans, _CHUNK)]:
        hashes = np.array(part, "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(part)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """``fingerprint`` of a text column, as a signed 64-bit number."""
    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return hashed(text)


def block_masks(max_bits: int, items: int) -> list[int]:
    """Bit masks of which any two fingerprints within ``max_bits`` agree on at least one.

    The 64 bits are cut into ``max_bits + r`` blocks; ``max_bits`` differing bits touch at
    most ``max_bits`` of them, so r blocks agree.  r grows with the number of items so that
    chance agreement stays rare: r blocks hold more bits than the items have.
    """
    r = 1
    while 64 * r / (max_bits + r) < math.log2(items + 1) + 4 and r < 5:
        r += 1
    cuts = [round(64 * i / (max_bits + r)) for i in range(max_bits + r + 1)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in itertools.combinations(blocks, r)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _close_in_groups(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Links that span each group of close fingerprints: one row per item at most."""
    group, bits, item = rows["g"].to_numpy(), rows["fingerprint"].to_numpy(), rows["item"].to_numpy()
    label, at, step = np.arange(len(rows)), np.arange(len(rows)), 0
    while True:
        step += 1
        at = at[at + step < len(rows)]
        at = at[group[at] == group[at + step]]
        if not len(at):
            break
        near = at[np.bitwise_count(np.bitwise_xor(bits[at], bits[at + step]).view(np.uint64)) <= max_bits]
        merge_labels(label, near, near + step)
    linked = np.flatnonzero(label != np.arange(len(rows)))
    return pd.DataFrame({"a": item[linked], "b": item[label[linked]]})


def close_fingerprints(items: DataFrame, max_bits: int, group_rows: int = 8192) -> DataFrame:
    """``items`` (fingerprint, item), fingerprints distinct -> links (a, b) between items.

    Following the links reaches exactly the items that a chain of fingerprints within
    ``max_bits`` bits reaches.  Items are joined on blocks of equal bits and then verified.
    Blocks held by one item only are left out before any comparison.  A block with more
    than ``group_rows`` items is cut into parts, and every pair of parts becomes a group
    of its own, so no task holds more than about two parts.
    """
    masks = block_masks(max_bits, items.count())
    keyed = items.select("fingerprint", "item", F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(masks)])).alias("block"))
    shared = keyed.groupBy("block").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / group_rows).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    grouped = (keyed.join(shared, "block")
               .withColumn("parts", parts).withColumn("own", own)
               .withColumn("pair", F.explode(F.expr("transform(sequence(0, parts - 1), p -> struct(least(p, own), greatest(p, own)))")))
               .select(F.xxhash64("block", "pair").alias("g"), "fingerprint", "item"))

    def close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for rows in batches:
            rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
            group = rows["g"].to_numpy()
            last = int(np.searchsorted(group, group[-1])) if len(group) else 0
            rest = rows.iloc[last:]
            yield _close_in_groups(rows.iloc[:last], max_bits)
        if rest is not None:
            yield _close_in_groups(rest, max_bits)

    return grouped.repartition("g").sortWithinPartitions("g").mapInPandas(close, "a long, b long").distinct()


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(id, fingerprint, component_id), one row per row of ``docs``.

    ``component_id`` is the smallest id reachable through fingerprints that differ in at
    most ``max_bits`` bits, the row's own id included.  NULL and empty texts have fingerprint
    0 and link like any other.  Equal fingerprints are compared once, however many rows
    have them.  Rows without an id get the component of their fingerprint; it is NULL if
    no linked row has an id.
    """
    marks = stage(docs.select(F.col(id_col).cast("long").alias("id"), fingerprints(F.col(text_col), shingle_words).alias("fingerprint")),
                  "fingerprints")
    classes = stage(marks.groupBy("fingerprint").agg(F.min("id").alias("item")), "fingerprint-classes")
    found = connected_components(close_fingerprints(classes.where("item IS NOT NULL"), max_bits))
    groups = (classes.join(found, classes["item"] == found["node"], "left")
              .select("fingerprint", F.coalesce("component", "item").alias("component_id")))
    return marks.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
