"""Mixing sources to target weights: balanced sampling of documents by the cube method."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caselens.llm.storage import WORD, stage

PART_UNITS = 50_000
_EXACT = 1e-9


def cube_flight(size: np.ndarray, chance: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move inclusion chances to 0 or 1, keeping their sum and their sum of sizes, until at most two are open.

    Three open units always allow a direction that changes neither sum.  The chances
    move along it, one way or the other with the odds that keep each expectation, until one
    of them is decided.  Chances within a rounding error of 0 or 1 count as decided.
    """
    chance = np.where(np.abs(chance - np.round(chance)) <= _EXACT, np.round(chance), chance)
    waiting = np.flatnonzero((chance > 0) & (chance < 1))[::-1].tolist()
    size, open_units = size.astype(float).tolist(), []
    value = chance.tolist()
    draws = iter(rng.random(len(waiting) + 1).tolist())
    while True:
        while waiting and len(open_units) < 3:
            open_units.append(waiting.pop())
        if len(open_units) < 3:
            return np.array(value)
        i, j, k = open_units
        way = (size[j] - size[k], size[k] - size[i], size[i] - size[j])
        if way == (0, 0, 0):
            way = (1, -1, 0)
        scale = max(map(abs, way))
        way = [w / scale for w in way]
        up = min((1 - value[u]) / w if w > 0 else value[u] / -w for u, w in zip(open_units, way) if w)
        down = min(value[u] / w if w > 0 else (1 - value[u]) / -w for u, w in zip(open_units, way) if w)
        step = up if next(draws) * (up + down) < down else -down
        for u, w in zip(open_units, way):
            value[u] = min(1.0, max(0.0, value[u] + step * w))
            if value[u] < _EXACT or value[u] > 1 - _EXACT:
                value[u] = float(round(value[u]))
        left = [u for u in open_units if 0 < value[u] < 1]
        open_units = left if len(left) < 3 else left[1:]


def land(size: np.ndarray, wanted: float, chance: np.ndarray) -> np.ndarray:
    """Decide the last one or two open units so that the sum of sizes comes closest to ``wanted``.

    What then still lacks or exceeds is made up by documents of about that size that change
    sides, two at most and only while the gap shrinks.
    """
    at = np.flatnonzero((chance > 0) & (chance < 1))
    options = np.array(np.meshgrid(*[[0, 1]] * len(at))).T.reshape(-1, len(at)) if len(at) else np.zeros((1, 0))
    chance = chance.copy()
    chance[at] = 0
    chance[at] = options[np.abs(chance @ size + options @ size[at] - wanted).argmin()]
    for _ in range(2):
        gap = wanted - chance @ size
        after = np.abs(gap - np.where(chance == 0, size, -size))
        if not len(after) or after.min() >= abs(gap):
            break
        chance[after.argmin()] = 1 - chance[after.argmin()]
    return chance


def _balance(level: int, last: bool):
    """The flight of one part of a source; the last one also lands."""
    def balance(rows: pd.DataFrame) -> pd.DataFrame:
        seed = zlib.crc32(f"{rows['source'].iloc[0]}\n{rows['part'].iloc[0]}\n{level}".encode())
        rows = rows.drop(columns="part").sort_values(["size", "id"], ascending=[False, True], kind="stable")
        size = rows["size"].to_numpy()
        start = rows["chance"].to_numpy()
        chance = cube_flight(size, start, np.random.default_rng(seed))
        return rows.assign(chance=land(size, float(start @ size), chance) if last else chance)
    return balance


def source_targets(sources: DataFrame, most: float) -> DataFrame:
    """``sources`` (source, size, weight) with ``target``: all sizes shared by weight, none above ``most`` times its size.

    What a source can't take is shared again by weight among the others.  Every pass over
    the sources raises the share of one unit of weight, until no further source reaches its limit.
    """
    limit = F.col("size") * F.lit(float(most))
    share = 0.0
    total = sources.agg(F.sum("size")).first()[0] or 0
    while True:
        full = limit <= F.col("weight") * share
        row = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (total - (row[0] or 0.0)) / row[1] if row[1] else share
        if higher <= share * (1 + 1e-12):
            return sources.withColumn("target", F.least(limit, F.col("weight") * share))
        share = higher


def mix_copies(docs: DataFrame, weights: tuple[float, ...], most: int = 3, id_col: str = "doc_id", text_col: str = "text",
               source_col: str = "source", part_units: int = PART_UNITS) -> DataFrame:
    """(id, source, size, source_size, target, copies), one row per row of ``docs``.

    The size of a document is its number of words; NULL has none.  ``weights`` repeat over the
    sources in code point order, no source last.  A source's documents are all taken the whole
    number of times that its target holds; the cube method then chooses the documents to take once more,
    so that the source's words and documents both meet their totals.  Parts of a
    source are balanced by themselves, larger documents first, and leave two open units each at most; these meet
    again in fewer parts, and the last ones are rounded (``land``).  Draws depend on the ids and sources only,
    so reruns agree.  Rows that share id, source and size are interchangeable.
    """
    part_units = max(4, part_units)  # fewer would not shrink from pass to pass
    units = stage(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-units")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    sources = stage(units.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("units")).withColumn("weight", weight), "mix-sources")
    targets = source_targets(sources, most).withColumnsRenamed({"source": "of", "size": "source_size"}).drop("weight")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    state = (units.join(targets, units["source"].eqNullSafe(targets["of"])).drop("of")
             .withColumn("whole", F.floor(ratio)).withColumn("chance", ratio - F.floor(ratio)))
    largest = sources.agg(F.max("units")).first()[0] or 0
    level, schema, decided = 0, None, []

    while True:
        parts = F.ceil(F.col("units") / part_units).cast("int")
        last = largest <= part_units
        keyed = state.withColumn("part", F.pmod(F.xxhash64("id", F.lit(level)), parts))
        schema = schema or ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in state.schema)

        state = stage(keyed.groupBy("source", "part").applyInPandas(_balance(level, last), schema), "mix-flight")
        if last:
            decided.append(state)
            break
        decided.append(state.where("chance IN (0, 1)"))
        state = state.where("chance NOT IN (0, 1)").withColumn("units", 2 * parts)
        largest, level = 2 * -(-largest // part_units), level + 1
    rows = decided[0]
    for more in decided[1:]:
        rows = rows.unionByName(more)
    return rows.select("id", "source", "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("long").alias("copies"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...], most: int = 3, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source") -> DataFrame:
    """``docs`` as the mix takes them: each row as often as ``mix_copies`` says, the columns unchanged.

    Rows that share id, source and size are taken equally often or some of them once more, so two numbers say how often for all.
    One struct holds the three, as it equals itself even around NULL: join and window then need the same partitions, and the texts
    are shuffled once.
    """
    copies = mix_copies(docs, weights, most, id_col, text_col, source_col)
    least = F.min("copies")
    taken = copies.groupBy(F.struct("id", "source", "size").alias("key")).agg(least.alias("least"), (F.sum("copies") - least * F.count("*")).alias("more"))
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.struct("*").alias("row"), F.struct(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")).alias("own"))
    nth = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    found = (rows.join(taken.where("least + more > 0"), F.col("own") == F.col("key"))
             .select("row", (F.col("least") + (nth <= F.col("more")).cast("int")).cast("int").alias("copies")).where("copies > 0"))
    return found.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
