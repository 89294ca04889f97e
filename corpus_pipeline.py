"""A training corpus from raw documents: known languages, no copies, a weighted mix, packed sequences.

``STAGES`` lists the steps.  Each takes (spark, docs, folder), with ``docs`` what the step before
kept, and returns a DataFrame; all but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caselens.llm import queries as Q
from caselens.llm.exact_dedup import drop_exact_duplicates
from caselens.llm.language_id import fit_languages, keep_languages
from caselens.llm.packing import pack_documents
from caselens.llm.simhash import simhash_components
from caselens.llm.source_mix import mixed_documents
from caselens.llm.storage import stage

LANGUAGES: tuple[str, ...] | None = None


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the language model puts in one of ``LANGUAGES``, or in any that the labelled documents teach if that is None.

    Texts without letters go.  If no document has a label, no language is learned, and
    texts with letters stay all the same.
    """
    return keep_languages(docs, fit_languages(docs, Q.tokenizer_file("piece_bpe_32k.model")), LANGUAGES)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of close SimHash fingerprints, the one with the smallest id."""
    found = simhash_components(docs, shingle_words=Q.SHINGLE_WORDS, max_bits=Q.MAX_BITS)
    dropped = found.where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as a mix by source weights takes it."""
    return mixed_documents(docs, Q.SOURCE_WEIGHTS, Q.MOST_COPIES)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document with their place in sequences of 4096 tokens."""
    return pack_documents(docs, Q.tokenizer_file("word_bpe_49k.json"), 1, Q.SEQUENCE_TOKENS)


STAGES = [("language", keep_known_languages), ("exact copies", keep_one_copy), ("near copies", keep_one_near_copy),
          ("mix", mix_sources), ("pack", pack_sequences)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder, each to the written result of the one before."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
