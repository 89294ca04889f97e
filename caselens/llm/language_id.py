"""Language identification: piece probabilities per language, summed over all ways to cut a word."""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from caselens.llm.worker import kept

UNKNOWN = "und"
DOCS_PER_LANGUAGE = 60
PART_LETTERS = 30
KNOWN_WORDS = 400_000
_PARTS_AT_ONCE = 5_000  # parts of words scored together
_LETTERS_AT_ONCE = 1 << 19  # texts whose new words are scored together
_ROUNDS = 3
_FLOOR = 1e-7
_START = "▁"  # marks the start of a word, as in the vocabulary
_WORDS = re.compile(r"[^\W\d_]+")


def _letter_words(text: str) -> list[str]:
    """The lower-cased runs of letters; signs such as ½ or ² are none."""
    words = _WORDS.findall(text.lower())
    if text.isascii() or all(map(str.isalpha, words)):
        return words
    return [part for word in words for part in "".join(c if c.isalpha() else " " for c in word).split()]


def vocabulary(path: str) -> list[str]:
    """The pieces of a public sentencepiece model that are made of letters, lower-cased."""
    model = SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p == _START or p.removeprefix(_START).isalpha())


def _parts(word: str) -> list[str]:
    """A word with its start mark; longer ones are scored in parts."""
    word = _START + word
    return [word[i:i + PART_LETTERS] for i in range(0, len(word), PART_LETTERS)]


def fit_pieces(words: Counter[str], pieces: list[str]) -> dict[str, float]:
    """Piece probabilities by expectation maximisation over all segmentations of the words."""
    chance, longest = dict.fromkeys(pieces, 1 / len(pieces)), max(map(len, pieces))
    parts: Counter[str] = Counter()
    for word, count in words.items():
        for part in _parts(word):
            parts[part] += count
    for _ in range(_ROUNDS):
        used = dict.fromkeys(pieces, 0.01)
        for part, count in parts.items():
            n = len(part)
            forward, back, arcs = [1.0] + [0.0] * n, [0.0] * n + [1.0], []
            for end in range(1, n + 1):
                for start in range(max(0, end - longest), end):
                    p = chance.get(part[start:end]) or (_FLOOR if end - start == 1 else 0)
                    if p:
                        arcs.append((start, end, p))
                        forward[end] += forward[start] * p
            for start, end, p in reversed(arcs):
                back[start] += p * back[end]
            for start, end, p in arcs:
                if (piece := part[start:end]) in used:
                    used[piece] += count * forward[start] * p * back[end] / forward[n]
        total = sum(used.values())
        chance = {piece: count / total for piece, count in used.items()}
    return chance


class LanguageScorer:
    """Log likelihoods of words in every language, remembered per word."""

    def __init__(self, languages: list[str], pieces: dict[str, tuple[float, ...]]):
        self.languages, self.pieces = languages, pieces
        by_length: dict[int, list[str]] = {1: []}
        for piece in pieces:
            by_length.setdefault(len(piece), []).append(piece)
        # Of each length the pieces and their chances; the last row is that of any other string.
        self.by_length = {size: (pa.array(same, pa.string()), np.array([*map(pieces.get, same), [_FLOOR if size == 1 else 0.0] * len(languages)]))
                          for size, same in sorted(by_length.items(), reverse=True)}
        self.known: dict[str, int] = {}
        self.rows: np.ndarray = np.empty((1024, len(languages)))

    def _ways(self, parts: list[str]) -> np.ndarray:
        """The probability of all cuts of each part in every language; the longest part stands first.

        The forward algorithm, for all parts at once: ``ways[i]`` sums the probability of all cuts of the first i letters
        of the parts that have as many.
        """
        lengths, letters = np.fromiter(map(len, parts), np.int64, len(parts)), pa.array(parts, pa.string())
        ways = [np.ones((len(parts), len(self.languages)))]
        for end in range(1, lengths[0] + 1):
            reach = int(np.count_nonzero(lengths >= end))
            here = np.zeros((reach, len(self.languages)))
            for size, (same, chances) in self.by_length.items():
                if size <= end:
                    found = pc.index_in(pc.utf8_slice_codeunits(letters.slice(0, reach), end - size, end), value_set=same)
                    here += ways[end - size][:reach] * chances.take(pc.fill_null(found, len(same)).to_numpy(), axis=0)
            ways.append(here)
        return np.concatenate([ways[length][np.count_nonzero(lengths > length):] for length in range(lengths[0], 0, -1)])

    def score(self, words: list[str]) -> np.ndarray:
        """The log likelihood of each word in every language, a row per word."""
        total = np.zeros((len(words), len(self.languages)))
        parts = sorted(((row, part) for row, word in enumerate(words) for part in _parts(word)), key=lambda p: -len(p[1]))
        for at in range(0, len(parts), _PARTS_AT_ONCE):
            rows, some = zip(*parts[at:at + _PARTS_AT_ONCE])
            np.add.at(total, list(rows), np.log(self._ways(some)))
        return total

    def learn(self, words: set[str]) -> None:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        while len(self.known) + len(words) > len(self.rows):
            self.rows = np.concatenate([self.rows, np.empty_like(self.rows)])
        if new := [w for w in words if w not in self.known]:
            self.rows[len(self.known):len(self.known) + len(new)] = self.score(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))

    def predict(self, text: str | None) -> tuple[str | None, float]:
        """(language, its posterior probability among the learned ones); ``und`` and 0 without letters.

        If no language was learned, texts with letters have None and 0.
        """
        return next(self.predict_all([text]))

    def predict_all(self, texts: Iterable[str | None]) -> Iterator[tuple[str | None, float]]:
        """``predict`` for each text; the new words of many texts are scored together."""
        waiting, letters = [], 0
        for text in texts:
            waiting.append(_letter_words(text or ""))
            letters += len(text or "")
            if letters > _LETTERS_AT_ONCE:
                yield from self._predict(waiting)
                waiting, letters = [], 0
        yield from self._predict(waiting)

    def _predict(self, texts: list[list[str]]) -> Iterator[tuple[str | None, float]]:
        if self.languages:
            self.learn(set().union(*texts))
        for words in texts:
            if not words:
                yield UNKNOWN, 0.0
            elif not self.languages:
                yield None, 0.0
            else:
                score = self.rows[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))].sum(axis=0)
                odds = np.exp(score - score.max())
                best = int(odds.argmax())
                yield self.languages[best], float(odds[best] / odds.sum())


def fit_languages(labelled: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageScorer:
    """Learn the piece probabilities of every language in ``lang_col``.

    Of each language at most ``docs_per_language`` texts are read, chosen by a hash of the id;
    rows without an id, a text or a language teach nothing.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (rows.where("id IS NOT NULL AND lang IS NOT NULL AND text IS NOT NULL").select("id", "lang")
              .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= docs_per_language).select("id", "lang"))

    def fit(docs: pd.DataFrame) -> pd.DataFrame:
        words: Counter[str] = Counter()
        for text in docs["text"]:
            words.update(_letter_words(text))
        chance = fit_pieces(words, vocabulary(vocabulary_path))
        return pd.DataFrame({"lang": docs["lang"].iloc[0], "piece": list(chance), "p": list(chance.values())})

    # At most docs_per_language ids of each language are broadcast.
    found = rows.join(F.broadcast(chosen), ["id", "lang"]).groupBy("lang").applyInPandas(fit, "lang string, piece string, p double").toPandas()
    table = found.pivot(index="piece", columns="lang", values="p").sort_index(axis=1)
    return LanguageScorer(list(table.columns), dict(zip(table.index, map(tuple, table.to_numpy().tolist()))))


def _prediction(docs: DataFrame, scorer: LanguageScorer, text_col: str) -> Column:
    """The language and the score of each text, as a struct."""
    table = docs.sparkSession.sparkContext.broadcast(scorer.pieces)
    languages, model = tuple(scorer.languages), uuid.uuid4().hex

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = kept(("languages", model), lambda: LanguageScorer(list(languages), table.value))
        for texts in batches:
            yield pd.DataFrame(own.predict_all(texts), columns=["lang_pred", "score"])

    return F.pandas_udf(predict, "lang_pred string, score double")(F.col(text_col))


def predict_languages(docs: DataFrame, scorer: LanguageScorer, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from the text alone."""
    return docs.withColumn("_found", _prediction(docs, scorer, text_col)).select("*", "_found.*").drop("_found")


def keep_languages(docs: DataFrame, scorer: LanguageScorer, languages: Sequence[str] | None = None, text_col: str = "text") -> DataFrame:
    """The rows whose text is in one of ``languages``, or in any learned language if None is given.

    Texts without letters are in no language.  If none was learned, nothing is known about texts with letters, and they stay.
    Other columns may have any name.
    """
    name = f"found_{uuid.uuid4().hex}"
    found = F.col(f"{name}.lang_pred")
    fits = found != UNKNOWN if languages is None else found.isin(list(languages))
    return docs.withColumn(name, _prediction(docs, scorer, text_col)).where(F.coalesce(fits, F.lit(True))).drop(name)
