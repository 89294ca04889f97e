"""The operators applied to the tables of a folder: each takes (spark, folder) and returns a DataFrame.

Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.llm.embedding_dedup import embedding_components
from caselens.llm.exact_dedup import exact_duplicates
from caselens.llm.language_id import fit_languages, predict_languages
from caselens.llm.packing import ids_checksum, pack_documents
from caselens.llm.ranked_search import best_documents
from caselens.llm.secret_scan import scan_secrets
from caselens.llm.simhash import simhash_components
from caselens.llm.source_mix import mix_copies
from caselens.llm.substring_dedup import repeated_passages
from caselens.llm.token_counts import count_tokens
from caselens.llm.token_files import token_checksums, write_token_files
from caselens.llm.url_filter import Rule, fit_url_classifier, judge_urls, labelled_urls
from caselens.llm.whitening import whitened_vectors

SHINGLE_WORDS, MAX_BITS = 3, 3
SOURCE_WEIGHTS, MOST_COPIES = (5.0, 2.0, 1.0), 3
SEQUENCE_TOKENS = 4096
TOKEN_LIMIT = 2048
URL_RULES = (Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
             Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors linked by a cosine of 0.9 or more, and the one to keep."""
    return embedding_components(_table(spark, folder, "embeddings"), min_cosine=0.9)


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most three bits."""
    found = simhash_components(_table(spark, folder, "documents"), shingle_words=SHINGLE_WORDS, max_bits=MAX_BITS)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of its group of equal texts."""
    return exact_duplicates(_table(spark, folder, "documents"))


def weighted_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    mix = mix_copies(_table(spark, folder, "documents"), SOURCE_WEIGHTS, MOST_COPIES)
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document, or piece of a long one, in sequences of 4096 tokens, and a checksum of its packed ids."""
    packed = pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), 1, SEQUENCE_TOKENS)
    return packed.select(F.col("id").alias("doc_id"), "piece", "start", "length", ids_checksum(F.col("ids")).alias("ids_crc32"), "sequence_id", "offset")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """An allow or block verdict for the URL of every page."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES, fit_url_classifier(labelled_urls(spark)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scorer = fit_languages(docs.where(~held_out), tokenizer_file("piece_bpe_32k.model"))
    return predict_languages(docs, scorer).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files, reads them back and returns each document's place and checksum."""
    files, index = write_token_files(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), 0)
    return token_checksums(files, index).withColumnRenamed("id", "doc_id")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 35 or more words that occur elsewhere too."""
    found = repeated_passages(_table(spark, folder, "documents"), window=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret found in every document, with counts and a digest of the fixed patterns' findings."""
    spans, base = F.col("spans"), F.filter("spans", lambda s: s["kind"] != "guess")
    listed = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scan_secrets(_table(spark, folder, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it exceeds the limit of a context of 2048 tokens."""
    counts = count_tokens(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, to find benchmark texts in the corpus."""
    return best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), most=20)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its 16 leading principal components, each with variance 1."""
    found = whitened_vectors(_table(spark, folder, "embeddings"), most=16)
    return found.withColumn("deviation", F.col("deviation").cast("long")).withColumnRenamed("id", "vec_id")
