"""Packing documents into sequences of a fixed number of tokens by hierarchical best fit."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselens.llm.storage import stage
from caselens.llm.tokens import encoded_slices

BLOCK_ITEMS = 50_000
FAN_IN = 16
NEARLY_FULL = 0.98


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each item: longest items first, each into the fullest bin that has room."""
    bins, offsets, sizes = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), lengths.tolist()
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0  # bit r of rooms: some bin has exactly r places left
    for item in np.argsort(-lengths, kind="stable").tolist():
        need = sizes[item]
        if fits := rooms >> need:
            room = need + (fits & -fits).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, used = capacity, used, used + 1
        bins[item], offsets[item] = chosen, capacity - room
        if room := room - need:
            by_room[room].append(chosen)
            rooms |= 1 << room
    return bins, offsets


def _checksums(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    raw = memoryview(ids.astype("<u4").tobytes())
    return pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], pa.int64())


def ids_checksum(ids: Column) -> Column:
    """The unsigned CRC-32 of each row's ids as little-endian unsigned 32-bit integers."""
    def sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield _checksums(lists.values.to_numpy(), lists.offsets.to_numpy())

    return F.arrow_udf(sums, "long")(ids)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids_crc32, ids): each text's ids and ``end_id``, cut only where longer than ``capacity``.

    NULL and empty texts have one piece with the end id.  ``ids_crc32`` is the ``ids_checksum`` of the piece.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for at, ids, offsets in encoded_slices(rows["text"], tokenizer, end_id):
                count = -(-np.diff(offsets) // capacity)
                doc = np.repeat(np.arange(len(count)), count)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
                start = piece * capacity
                length = np.minimum(capacity, np.diff(offsets)[doc] - start)
                bounds = np.append(offsets[doc] + start, len(ids))
                columns = [rows["id"].take(pa.array(doc + at)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), _checksums(ids, bounds),
                           pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids_crc32", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long, ids array<int>"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(pieces, schema)


def _packed(items: DataFrame, blocks: int, level: int, capacity: int, target: str, offset: str) -> DataFrame:
    """Best fit within each of ``blocks`` blocks of ``items`` (length, ...): adds the bin and the offset."""
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_fit(rows["length"].to_numpy(), capacity)
        base = (level << 56) + (int(rows["block"].iloc[0]) << 28)
        return rows.drop(columns="block").assign(**{target: bins + base, offset: offsets})

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in items.schema)
    return (items.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)).cast("int"))
            .groupBy("block").applyInPandas(pack, f"{schema}, {target} long, {offset} long"))


def pack_items(items: DataFrame, capacity: int, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``items`` (length from 1 to ``capacity``, other columns) with ``sequence_id`` and ``offset``.

    Every block of items packs its own; bins that are nearly full are final.  The others
    move on as items themselves: the underfull bins of ``FAN_IN`` blocks meet in one, which packs them
    again, until one block is left or their number no longer allows fewer blocks.  Each
    item keeps its place within its bin, so sequences have no gaps.  No task holds more than
    about ``block_items`` rows.
    """
    items = stage(items, "pack-items")
    blocks = max(1, math.ceil(items.count() / block_items))
    placed = stage(_packed(items, blocks, 0, capacity, "sequence_id", "offset"), "packed")
    bins = placed.groupBy("sequence_id").agg(F.sum("length").alias("length"))
    level = 0
    while blocks > 1:
        level += 1
        underfull = stage(bins.where(F.col("length") < NEARLY_FULL * capacity), "underfull")
        fewer = max(1, math.ceil(blocks / FAN_IN), math.ceil(underfull.count() / block_items))
        if fewer >= blocks:
            break
        blocks = fewer
        moved = stage(_packed(underfull, blocks, level, capacity, "merged_id", "shift"), "merged-bins")
        placed = (placed.join(moved.select("sequence_id", "merged_id", "shift"), "sequence_id", "left")
                  .withColumn("offset", F.col("offset") + F.coalesce("shift", F.lit(0)))
                  .withColumn("sequence_id", F.coalesce("merged_id", "sequence_id")).drop("merged_id", "shift"))
        bins = moved.groupBy(F.col("merged_id").alias("sequence_id")).agg(F.sum("length").alias("length"))
    return placed


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``token_pieces`` of all texts, ids included, with ``sequence_id`` and ``offset``.

    A sequence is the ids of its pieces in the order of their offsets.  Only lengths take part in the
    packing; a number for each piece finds its ids again, so documents may repeat and ids may be NULL.
    """
    pieces = stage(token_pieces(docs, tokenizer, end_id, capacity, id_col, text_col).withColumn("item", F.monotonically_increasing_id()), "token-pieces")
    placed = pack_items(pieces.select("item", "length"), capacity)
    return pieces.join(placed.drop("length"), "item").drop("item")
