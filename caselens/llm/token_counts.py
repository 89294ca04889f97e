"""Counting the tokens of whole texts by merging arrays of symbols."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caselens.llm.tokens import ByWord, Ragged, special_strings, text_slices
from caselens.llm.worker import kept

_NONE = np.iinfo(np.int32).max  # the rank of two symbols that never merge


class MergeTable:
    """The merges of a byte-pair vocabulary as sorted arrays: pairs of symbols, ranks and merged symbols."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.size = max(vocabulary.values()) + 1
        pairs = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)  # by rank
        self.ranks = np.argsort(pairs, kind="stable").astype(np.int32)
        self.pairs = pairs[self.ranks]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, or ``_NONE``."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], _NONE)


def surviving_symbols(symbols: np.ndarray, sizes: np.ndarray, table: MergeTable) -> np.ndarray:
    """How many symbols each sequence keeps when all its merges are done.

    ``symbols`` holds the sequences one after the other, none of them empty.  All sequences merge in
    step: in each round every one finds its lowest rank and merges all pairs of that rank,
    from left to right.  Sequences without a pair to merge leave with their count.  As in every trained
    vocabulary, a merge must rank after those that make its two symbols.
    """
    counts, owner = np.zeros(len(sizes), np.int64), np.repeat(np.arange(len(sizes)), sizes)
    rank = np.full(len(symbols), _NONE, np.int32)  # of each symbol with the next one of its sequence

    def rerank(at: np.ndarray) -> None:
        at = at[(at >= 0) & (at < len(symbols))]
        inner = at[at + 1 < len(symbols)]
        inner = inner[owner[inner] == owner[inner + 1]]
        rank[at] = _NONE
        rank[inner] = table.rank(symbols[inner], symbols[inner + 1])

    rerank(np.arange(len(symbols)))
    while len(symbols):
        starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
        lengths, lowest = np.diff(np.append(starts, len(symbols))), np.minimum.reduceat(rank, starts)
        done = lowest == _NONE
        counts[owner[starts[done]]] = lengths[done]
        hits = np.flatnonzero((rank == np.repeat(lowest, lengths)) & (rank != _NONE))
        # Hits side by side share a symbol ("aaa"): of such a run every other one merges.
        run = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) != 1, hits, 0))
        hits = hits[(hits - run) % 2 == 0]
        symbols[hits] = table.merged[rank[hits]]
        stay = np.repeat(~done, lengths)
        stay[hits + 1] = False
        moved = np.cumsum(stay)[hits] - 1
        symbols, owner, rank = symbols[stay], owner[stay], rank[stay]
        rerank(np.concatenate([moved - 1, moved]))
    return counts


class TokenCounter:
    """Counts tokens as the ``tokenizers`` library does by default, without added special tokens.

    The file must hold a byte-level byte-pair vocabulary.  The library normalises and splits the texts; the merging is ``surviving_symbols``.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        model = json.loads(self.tokenizer.to_str())["model"]
        if model["type"] != "BPE" or model["continuing_subword_prefix"] or model["byte_fallback"] or model["ignore_merges"]:
            raise ValueError(f"{path} isn't a plain byte-pair vocabulary")
        vocabulary, end = model["vocab"], model["end_of_word_suffix"] or ""
        self.table = MergeTable(vocabulary, [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]])
        # The symbol of each byte's letter, inside and at the end of a part.
        letters = [c for c in vocabulary if len(c) == 1]
        self.inside, self.last = np.full((2, max(map(ord, letters)) + 1), -1, np.int64)
        for letter in letters:
            self.inside[ord(letter)], self.last[ord(letter)] = vocabulary[letter], vocabulary[letter + end]
        self.special = special_strings(self.tokenizer)
        self.count = ByWord(self._count, self.special)

    def _parts(self, text: str) -> list[str]:
        """The parts of a text that merge by themselves, in the letters that stand for bytes."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _count(self, texts: list[str]) -> Ragged:
        """One value for each text: its number of tokens."""
        parts, owner, total = [], [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            own = [text]
            for string in self.special:
                total[i] += sum(t.count(string) for t in own)
                own = [piece for t in own for piece in t.split(string)]
            for piece in own:
                parts += (found := self._parts(piece))
                owner += [i] * len(found)
        coded = pa.array(parts, pa.large_string()).dictionary_encode()
        distinct = coded.dictionary
        sizes = pc.utf8_length(distinct).to_numpy().astype(np.int64)
        points = np.frombuffer("".join(distinct.to_pylist()).encode("utf-32-le"), np.uint32)
        symbols, ends = self.inside[points], np.cumsum(sizes) - 1
        symbols[ends] = self.last[points[ends]]
        counts = surviving_symbols(symbols, sizes, self.table)
        np.add.at(total, np.array(owner, np.int64), counts[coded.indices.to_numpy()])
        return total, np.ones(len(texts), np.int64)


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) of every row: the UTF-8 length of the text and its number of tokens.

    NULL counts as an empty text, with 0 of both.  Rows may repeat and ids may be NULL; each row has its own result.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = kept(("counts", tokenizer), lambda: TokenCounter(tokenizer))
        for rows in batches:
            for at, texts in text_slices(rows["text"]):
                values, sizes = counter.count(texts)
                # A text has one value for each of its words.
                sums = np.diff(np.concatenate(([0], np.cumsum(values)))[np.concatenate(([0], np.cumsum(sizes)))])
                n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([rows["id"].slice(at, len(texts)), n_bytes, pa.array(sums)], ["id", "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(counted, f"id {kind}, n_bytes long, n_tokens long")
