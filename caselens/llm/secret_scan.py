"""Secrets in texts: known patterns, and values in credential context that are costly to guess."""

from __future__ import annotations

import base64
import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "guess")
MIN_GUESSES_LOG10 = 10.0
# Costs of longer values aren't remembered, so that the memory stays small.
REMEMBERED_LETTERS = 200

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
# Names that announce a credential, in wider use than the fixed pattern's, and the value after them: up to the
# closing quote of the line if it is assigned in quotes, otherwise up to white space or punctuation.
_CONTEXT = re.compile(r"""(?:passphrase|passcode|password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|credentials?|auth)["']?\s{0,3}
    (?:[:=]\s{0,3}(?:"(?P<double>[^"\r\n]{8,})"|'(?P<single>[^'\r\n]{8,})')|(?:[:=]|is\b)\s{0,3}["']?(?P<bare>[^\s"'<>,;]{8,}))""", re.I | re.A | re.X)
_PROSE_MARKS = str.maketrans("", "", ".,;:!?()'’-")
_CONTEXT_NAMES = ("pass", "pwd", "secret", "token", "key", "credential", "auth")

# Frequent words in passwords and in placeholder values, most frequent first.
COMMON_WORDS = ("password", "admin", "welcome", "letmein", "login", "master", "dragon", "monkey", "shadow", "secret", "hello",
                "test", "user", "root", "guest", "default", "example", "sample", "changeme", "change", "your", "here", "token",
                "key", "api", "value", "none", "null", "true", "false", "string", "placeholder", "love", "summer", "winter",
                "spring", "autumn", "sunshine", "princess", "football", "baseball", "superman", "batman", "please", "enter",
                "insert", "redacted", "hidden", "the", "and", "my", "is", "for", "with", "this", "that", "not", "new", "old")
# Token rank files whose entries of three or more letters rank the words of ordinary prose and their parts.
VOCABULARIES = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")
_KEY_ROWS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz")
_STEPS = {row[i:i + 2] for row in (*_KEY_ROWS, *(r[::-1] for r in _KEY_ROWS)) for i in range(len(row) - 1)}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
# As bytes, so that one translation finds runs of hexadecimal digits.
_TO_HEX_MARK = bytes(ord("h") if chr(c) in "0123456789abcdef" else ord(" ") for c in range(256))


@lru_cache(maxsize=2)
def word_ranks(folder: str) -> tuple[dict[str, int], int]:
    """The rank of every known word, the better one where lists share it, and the length of the longest."""
    lists = [list(COMMON_WORDS)]
    for name in VOCABULARIES:
        with open(os.path.join(folder, name), "rb") as lines:
            tokens = [base64.b64decode(line.split()[0]).decode(errors="ignore").removeprefix(" ").lower() for line in lines]
        lists.append(list(dict.fromkeys(t for t in tokens if len(t) >= 3 and t.isalpha())))
    ranks: dict[str, int] = {}
    for words in lists:
        for rank, word in enumerate(words, 1):
            ranks[word] = min(rank, ranks.get(word, rank))
    return ranks, max(map(len, ranks))


def guesses_log10(value: str, folder: str | None = None) -> float:
    """log10 of the guesses that the cheapest reading of ``value`` needs.

    The reading cuts the value into words of the ``VOCABULARIES`` in ``folder`` (``TOKENIZER_DIR`` by default), dates, repeated characters,
    keyboard or alphabet walks, and single characters guessed by brute force; the costs of its spans
    multiply.  ``best[i]`` is the cheapest way to read the first i characters.
    """
    ranks, longest = word_ranks(folder or os.environ["TOKENIZER_DIR"])
    low, n = value.lower(), len(value)
    best = [0.0] + [math.inf] * n
    walk = same = letters = 0  # where the walk, the repetition and the run of letters that end here began
    brute = math.log10(10 * any(c.isdigit() for c in value) + 26 * any(c.islower() for c in value)
                       + 26 * any(c.isupper() for c in value) + 33 * any(not c.isalnum() for c in value) or 10)
    for end in range(1, n + 1):
        if end > 1:
            walk = walk if low[end - 2:end] in _STEPS else end - 1
            same = same if low[end - 1] == low[end - 2] else end - 1
        letters = letters if value[end - 1].isalpha() else end
        cost = best[end - 1] + brute
        for start in range(max(letters, end - longest), end - 1):
            if rank := ranks.get(low[start:end]):
                cost = min(cost, best[start] + math.log10(rank) + (0.3 if value[start:end] != low[start:end] else 0))
        for start in {walk, *([walk + 1] if end - walk > 3 else [])}:
            if end - start >= 3:
                cost = min(cost, best[start] + math.log10(40 * (end - start)))
        if end - same >= 3:
            cost = min(cost, best[same] + brute + math.log10(end - same))
        for length in (4, 6, 7, 8, 10):
            if end >= length and _DATE.fullmatch(low, end - length, end):
                cost = min(cost, best[end - length] + math.log10(150 * (1 if length == 4 else 12 if length < 8 else 365)))
        best[end] = cost
    return best[n]


_remembered = lru_cache(maxsize=100_000)(guesses_log10)


def _cost(value: str, folder: str | None) -> float:
    """The guesses for a value in credential context.

    Of a quoted value with white space only the parts that aren't plain words count, since a sentence
    can't be told from a phrase made of words.
    """
    parts = value.split()
    if len(parts) > 1:
        parts = [p for p in parts if (word := p.translate(_PROSE_MARKS)) and not word.isalpha()]
    return sum((_remembered if len(p) <= REMEMBERED_LETTERS else guesses_log10)(p, folder) for p in parts)


def secret_spans(text: str | None, min_guesses_log10: float = MIN_GUESSES_LOG10, folder: str | None = None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every finding in code points, by start, then kind; NULL has none.

    ``assign``, ``access`` and ``hex`` are fixed patterns with a least length.  ``guess`` is a value
    in credential context that takes at least the given guesses, unless one other finding covers all of it.
    """
    text = text or ""
    found: list[tuple[str, int, int]] = []
    low = text.lower()
    if any(name in low for name in _CONTEXT_NAMES):
        found += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    if b"h" * 16 in text.encode().translate(_TO_HEX_MARK):
        found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    if any(name in low for name in _CONTEXT_NAMES):
        known = list(found)
        values = [(m[m.lastgroup], *m.span(m.lastgroup)) for m in _CONTEXT.finditer(text)]
        found += [("guess", start, end) for value, start, end in values
                  if not any(a <= start and end <= b for _, a, b in known) and _cost(value, folder) >= min_guesses_log10]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 min_guesses_log10: float = MIN_GUESSES_LOG10, folder: str | None = None) -> DataFrame:
    """(id, spans array of (kind, start, end)), one row per row of ``docs``; the array is empty where nothing is found.

    ``folder`` holds the ``VOCABULARIES``; it is the ``TOKENIZER_DIR`` of this process by default.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t, min_guesses_log10, folder)] for t in texts])

    spans = F.pandas_udf(scan, "array<struct<kind: string, start: long, end: long>>")
    return docs.select(F.col(id_col), spans(F.col(text_col)).alias("spans"))
