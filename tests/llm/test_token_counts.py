"""Token counts against the tokenizers library, on made-up texts."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from caselens.llm.token_counts import TokenCounter, count_tokens
from caselens.llm.tokens import TextEncoder

PIECES = ["a", "aa", "A", " ", "  ", "\n", "\t", "é", "é", "1", "23", "'s", "'LL", ".", "!!", "<|endoftext|>", "<|ENDOFTEXT|>", "\0", "½", "中文", "ß", "İ", "_", "😀", "the", "ing"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_equal_the_library(name):
    path, rng = f"{os.environ['TOKENIZER_DIR']}/{name}", np.random.default_rng(4)
    texts = ["".join(rng.choice(PIECES, rng.integers(0, 30))) for _ in range(3000)] + [None, "", "a" * 3000, "ab" * 2000, "中" * 500]
    values, sizes = TokenCounter(path).count(pa.array(texts))
    want = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [int(own.sum()) for own in np.split(values, np.cumsum(sizes)[:-1])] == want


def test_every_row_has_its_count(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    rows = [(1, "One two, three!", 9, "x"), (2, None, 9, None), (3, "", 9, "x"), (4, "é " * 40_000, 9, "x"), (1, "One two, three!", 9, "x"), (None, "one", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long, id string")
    got = sorted(map(tuple, count_tokens(docs, path).collect()), key=str)
    assert got == sorted([(1, 15, 5), (1, 15, 5), (2, 0, 0), (3, 0, 0), (4, 120_000, 40_000), (None, 3, 1)], key=str)
    assert count_tokens(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_cut_from_punctuation_keep_their_ids(name):
    encoder, rng = TextEncoder(f"{os.environ['TOKENIZER_DIR']}/{name}"), np.random.default_rng(6)
    signs = [" ", " ", "ab", "é", "ß", "İ", "'s", "'", ".", ",", ";", "_", "<", "̸", "̇", "7", "½", "中", "\n", "\t"]
    texts = ["".join(rng.choice(signs, rng.integers(0, 12))) for _ in range(3000)]
    ids, counts = encoder.encode(pa.array(texts))
    want = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert counts.tolist() == list(map(len, want)) and ids.tolist() == [i for one in want for i in one]
