"""Token ids in Arrow files: equal-length sequences with masks, read without copying."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caselens.llm.storage import stage
from caselens.llm.tokens import encoded_slices
from caselens.session import run_folder

SEQUENCE_IDS = 2048
BATCH_SEQUENCES = 512


def _open(folder: str):
    from pyarrow.fs import FileSystem
    return FileSystem.from_uri(folder)


class TokenWriter:
    """Writes a stream of ids as Arrow batches of ``tokens`` and ``mask``, fixed-size lists of one length.

    Every batch but the last has ``BATCH_SEQUENCES`` rows, so the place of an id follows
    from its number.  The last sequence is filled with zeros; its mask is false there.
    """

    def __init__(self, sink, dtype: np.dtype, length: int = SEQUENCE_IDS):
        self.length, self.rest = length, np.zeros(0, dtype)
        self.schema = pa.schema([("tokens", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.file = pa.ipc.new_file(sink, self.schema)

    def _batch(self, ids: np.ndarray) -> None:
        mask = np.ones(-(-len(ids) // self.length) * self.length, bool)
        mask[len(ids):] = False
        ids = np.concatenate([ids, np.zeros(len(mask) - len(ids), ids.dtype)])
        self.file.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)], schema=self.schema))

    def write(self, ids: np.ndarray) -> None:
        ids, size = np.concatenate([self.rest, ids]), BATCH_SEQUENCES * self.length
        for at in range(0, len(ids) - size + 1, size):
            self._batch(ids[at:at + size])
        self.rest = ids[len(ids) // size * size:].copy()

    def close(self) -> None:
        if len(self.rest):
            self._batch(self.rest)
        self.file.close()


class TokenReader:
    """Random access to a file of ``TokenWriter``; a local file is mapped, not read."""

    def __init__(self, folder: str, name: str):
        fs, path = _open(folder)
        local = fs.type_name == "local"
        self.file = pa.ipc.open_file(pa.memory_map(f"{path}/{name}") if local else fs.open_input_file(f"{path}/{name}"))
        self.length = self.file.schema.field("tokens").type.list_size
        self.number, self.batch = -1, None

    def _ids(self, number: int) -> np.ndarray:
        if number != self.number:
            self.number, self.batch = number, self.file.get_batch(number)["tokens"].flatten().to_numpy()
        return self.batch

    def ids(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from number ``start`` on; a view unless they cross two batches."""
        size, parts = BATCH_SEQUENCES * self.length, []
        while count:
            at = start % size
            parts.append(self._ids(start // size)[at:at + count])
            start, count = start + len(parts[-1]), count - len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate(parts) if parts else np.zeros(0, np.uint16)


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                      length: int = SEQUENCE_IDS) -> tuple[str, DataFrame]:
    """Encode ``docs`` into one file per task, in ascending order of id; returns the folder and its index.

    The index (file, id, first, n_tokens, start) tells where each document lies in its file
    and how many ids all documents before it have.  NULL and empty texts have the end id
    only; rows without an id come first, and rows that share one are ordered by text.
    A task writes a file with a new name, and only files in the index count: those of
    failed or repeated tasks are not in it.
    """
    folder = run_folder(docs.sparkSession, "llm/token-files")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, writer, first, sink = f"{uuid.uuid4().hex}.arrow", None, 0, None
        for rows in batches:
            for at, ids, offsets in encoded_slices(rows["text"], tokenizer, end_id):
                if writer is None:
                    fs, path = _open(folder)
                    fs.create_dir(path, recursive=True)
                    sink = fs.open_output_stream(f"{path}/{name}")
                    writer = TokenWriter(sink, ids.dtype, length)
                writer.write(ids)
                n = len(offsets) - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([TaskContext.get().partitionId()] * n, pa.int64()), pa.array([name] * n), rows["id"].slice(at, n).cast(pa.int64()),
                     pa.array(offsets[:-1] + first), pa.array(np.diff(offsets))], ["task", "file", "id", "first", "n_tokens"])
                first += len(ids)
        if writer:
            writer.close()
            sink.close()

    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id", "text")
    index = stage(ordered.mapInArrow(written, "task long, file string, id long, first long, n_tokens long"), "token-index")
    files = index.groupBy("task", "file").agg(F.sum("n_tokens").alias("ids"))  # one row per file
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return folder, index.join(files, "file").select("file", "id", "first", "n_tokens", (F.col("before") + F.col("first")).alias("start"))


def token_checksums(folder: str, index: DataFrame) -> DataFrame:
    """Read every document of ``index`` back from its file: (id, start, n_tokens, ids_crc32).

    The checksum is the unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, reader = None, None
        for rows in batches:
            sums = []
            for file, first, count in zip(rows["file"].to_pylist(), rows["first"].to_pylist(), rows["n_tokens"].to_pylist()):
                if file != name:
                    name, reader = file, TokenReader(folder, file)
                sums.append(zlib.crc32(reader.ids(first, count).astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays([rows["id"], rows["start"], rows["n_tokens"], pa.array(sums, pa.int64())],
                                             ["id", "start", "n_tokens", "ids_crc32"])

    return (index.repartition("file").sortWithinPartitions("file", "first")
            .mapInArrow(read, "id long, start long, n_tokens long, ids_crc32 long"))
