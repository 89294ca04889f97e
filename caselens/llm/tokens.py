"""Encoding whole texts with a tokenizer file of the ``tokenizers`` library, once per distinct word."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from caselens.llm.worker import kept

KNOWN_WORDS = 500_000
SLICE_BYTES = 4 << 20
_AT_ONCE = 5_000  # the library needs about a kilobyte for each string of a call

# A text that can't be cut at its spaces without changing ids: three or more white
# characters in a row, two at the end, or the mark that the cut uses.
_UNCUT = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]{3}|[\s\x0b\x1c-\x1f\x{85}\p{Z}]{2}$|\x00"

# A letter and the ASCII sign after it, but no apostrophe, which may belong to the word.
# Letters outside Latin-1 aren't cut off: some gain a combining mark in lower case.
_SIGN_AFTER_LETTER = r"([A-Za-zÀ-ÖØ-öø-ÿ])([!-&(-/:-@\[-`{-~])"

# Values of several texts one after the other, and how many each text has.
Ragged = tuple[np.ndarray, np.ndarray]


def take_ragged(values: np.ndarray, ends: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> Ragged:
    """The values of chosen ``rows``, one row after the other; row i ends at ``ends[i]``."""
    lengths = sizes[rows]
    at = np.repeat(ends[rows] - np.cumsum(lengths), lengths)
    at += np.arange(len(at))
    return values[at], lengths


class WordMemory:
    """Remembers what ``work`` returned for each word.

    Words stand in one Arrow array and their results in one NumPy array, some 20 bytes
    a word.  Beyond ``most`` words the half that was used last stays.
    """

    def __init__(self, work: Callable[[list[str]], Ragged], most: int = KNOWN_WORDS):
        self.work, self.most, self.turn = work, most, 0
        self.words = pa.array([], pa.large_string())
        self.values, self.sizes = work([])
        self.used = np.zeros(0, np.int64)

    def rows(self, words: pa.Array) -> np.ndarray:
        """The row of each of the distinct ``words``, worked out where it isn't known yet."""
        self.turn += 1
        if len(self.words) > self.most:
            stay = np.sort(np.argsort(self.used, kind="stable")[len(self.words) - self.most // 2:])
            self.values, _ = take_ragged(self.values, np.cumsum(self.sizes), self.sizes, stay)
            self.words, self.sizes, self.used = self.words.take(pa.array(stay)), self.sizes[stay], self.used[stay]
        found = pc.index_in(words, value_set=self.words)
        new = words.filter(found.is_null())
        rows = pc.fill_null(found, -1).to_numpy().astype(np.int64)
        rows[rows < 0] = len(self.words) + np.arange(len(new))
        values, sizes = self.work(new.to_pylist())
        self.values, self.sizes = np.concatenate([self.values, values]), np.concatenate([self.sizes, sizes])
        self.words = pa.concat_arrays([self.words, new])
        self.used = np.concatenate([self.used, np.zeros(len(new), np.int64)])
        self.used[rows] = self.turn
        return rows


class ByWord:
    """Works out texts of a tokenizer word by word: ``work`` gives the values of whole strings.

    Encoding a word costs far more than looking it up, and most words repeat.  A text
    is therefore cut before every space, its distinct parts also between a letter and
    the punctuation after it, and what is left is worked out once.
    This is exact for tokenizers that split texts at white space and between letters
    and other signs, and join a single space at most to the word after it, as
    byte-level and word-end vocabularies do; the few texts whose runs of white space would be cut too, and those that hold
    the string of a special token, are worked out whole.
    """

    def __init__(self, work: Callable[[list[str]], Ragged], special: list[str]):
        self.work, self.known = work, WordMemory(work)
        self.uncut = "|".join([_UNCUT, *map(re.escape, special)])

    def __call__(self, texts: pa.Array) -> Ragged:
        """The values of all texts; NULL counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, self.uncut)
        cut = pc.split_pattern(pc.replace_substring(pc.if_else(whole, "", texts), " ", "\0 "), "\0")
        parts = cut.flatten().dictionary_encode()
        values, sizes = self._parts(parts.dictionary.cast(pa.large_string()))
        flat, lengths = take_ragged(values, np.cumsum(sizes), sizes, parts.indices.to_numpy())
        ends = np.concatenate(([0], np.cumsum(lengths)))[cut.offsets.to_numpy()]
        counts = np.diff(ends)
        if not (odd := np.flatnonzero(whole.to_numpy(zero_copy_only=False))).size:
            return flat, counts
        pieces = np.split(flat, ends[1:-1])
        values, sizes = self.work(texts.take(pa.array(odd)).to_pylist())
        for i, own in zip(odd.tolist(), np.split(values, np.cumsum(sizes)[:-1])):
            pieces[i] = own
        return np.concatenate(pieces), np.fromiter(map(len, pieces), np.int64, len(pieces))

    def _parts(self, parts: pa.Array) -> Ragged:
        """The values of distinct parts of texts, from those of their words and punctuation."""
        cut = pc.split_pattern(pc.replace_substring_regex(parts, _SIGN_AFTER_LETTER, "\\1\0\\2"), "\0")
        words, known = cut.flatten().dictionary_encode(), self.known
        rows = known.rows(words.dictionary.cast(pa.large_string()))
        values, lengths = take_ragged(known.values, np.cumsum(known.sizes), known.sizes, rows[words.indices.to_numpy()])
        return values, np.diff(np.concatenate(([0], np.cumsum(lengths)))[cut.offsets.to_numpy()])


def special_strings(tokenizer: Tokenizer) -> list[str]:
    """The strings that the tokenizer takes for one token wherever a text holds them."""
    return [t.content for t in tokenizer.get_added_tokens_decoder().values()]


class TextEncoder:
    """Token ids of texts as the library gives them by default, without added special tokens."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.encode = ByWord(self._encode, special_strings(self.tokenizer))

    def _encode(self, texts: list[str]) -> Ragged:
        values, sizes = [np.zeros(0, self.dtype)], [np.zeros(0, np.int64)]
        for at in range(0, len(texts), _AT_ONCE):
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts[at:at + _AT_ONCE], add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, ids), np.int64, len(ids)))
            values.append(np.fromiter(chain.from_iterable(ids), self.dtype, int(sizes[-1].sum())))
        return np.concatenate(values), np.concatenate(sizes)


def text_slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, texts) in slices of about ``most_bytes``, a longer text by itself."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(size, (size[start - 1] if start else 0) + most_bytes, "right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def encoded_slices(texts: pa.Array, path: str, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Encode a column slice by slice: (first row, ids with ``end_id`` after each text, offsets of the texts in them)."""
    encoder = kept(("ids", path), lambda: TextEncoder(path))
    for start, part in text_slices(texts):
        flat, counts = encoder.encode(part)
        ends = np.cumsum(counts)
        yield start, np.insert(flat, ends, end_id), np.concatenate(([0], ends + np.arange(1, len(ends) + 1)))
