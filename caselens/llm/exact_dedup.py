"""Exact duplicates: a Bloom filter of possibly repeated texts decides which rows must meet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselens.llm.storage import WHITE_SPACE, stage

MIN_FILTER_BITS, MAX_FILTER_BITS = 1 << 16, 1 << 26


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of a text without its ASCII white space; NULL counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def _positions(digest: str, bits: int) -> list[str]:
    return [f"pmod(xxhash64({digest}, {seed}), {bits}L)" for seed in (1, 2)]


def repeated_filter(digests: DataFrame) -> tuple[Column, int]:
    """First pass: a Bloom filter of the ``digest`` values that may occur more than once.

    Each value sets two positions; only positions that two rows set stay in the filter.
    It has 16 positions per row, at most ``MAX_FILTER_BITS`` (8 MB): beyond that more lone
    rows look repeated and are grouped like the others, with the same result.
    Returned are the filter as a one-value column (64 positions per array entry) and its size.
    """
    bits = MIN_FILTER_BITS
    rows = digests.count()
    while bits < MAX_FILTER_BITS and bits < 16 * rows:
        bits *= 2
    first, second = _positions("digest", bits)
    words = (digests.select(F.explode(F.expr(f"array_distinct(array({first}, {second}))")).alias("at"))
             .groupBy("at").count().where("count > 1")
             .groupBy(F.expr("at div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(at % 64 AS int)))").alias("set")))
    filled = digests.sparkSession.range(bits // 64).withColumnRenamed("id", "word").join(words, "word", "left")
    listed = F.sort_array(F.collect_list(F.struct("word", F.coalesce("set", F.lit(0).cast("long")).alias("set"))))
    return filled.agg(listed["set"].alias("filter")).scalar(), bits


def maybe_repeated(repeated: Column, bits: int, digest: Column) -> Column:
    """Second pass: whether the filter holds both positions of ``digest``."""
    held = F.lit(True)
    for seed in (1, 2):
        at = F.pmod(F.xxhash64(digest, F.lit(seed)), F.lit(bits).cast("long"))
        entry = F.get(repeated, F.floor(at / 64).cast("int"))
        held = held & (F.call_function("getbit", entry, F.pmod(at, F.lit(64)).cast("int")) == 1)
    return held


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256), one row per row of ``docs``.

    Texts are equal if they are identical without ASCII white space; NULL is an empty
    text.  Of equal texts the one with the most characters stays, then the smallest id; an
    id comes before none.  Rows that share id and text are one document: they are all kept or all dropped.
    Only rows that the filter holds are shuffled; the others are known to be alone.
    """
    marks = stage(docs.select(F.col(id_col).alias("id"), F.char_length(F.coalesce(text_col, F.lit(""))).alias("chars"),
                              text_digest(F.col(text_col)).alias("digest")), "digests")
    repeated, bits = repeated_filter(marks.select("digest"))
    marked = marks.withColumn("maybe", maybe_repeated(repeated, bits, F.col("digest")))
    alone = marked.where("NOT maybe").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    rest = marked.where("maybe").select("id", "chars", "digest")
    groups = rest.groupBy("digest").agg(F.count("*").alias("group_size"), F.max(F.struct("chars", F.bitwise_not("id").alias("order"))).alias("best"))
    # Stored first, so that the join can broadcast few groups, or split the rows of a frequent text.
    together = rest.join(stage(groups, "groups"), "digest").select("id", F.bitwise_not("best.order").alias("keep_id"), "group_size", "digest")
    return alone.unionByName(together).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as in ``exact_duplicates``.

    Rows that the filter rules out pass through without a shuffle.  The others are
    reduced before they are shuffled, one row per text and task.  Of rows that share id and
    text, the largest in the order of the columns stays.
    """
    digest = text_digest(F.col(text_col))
    repeated, bits = repeated_filter(stage(docs.select(digest.alias("digest")), "digests"))
    rows = docs.select(F.struct("*").alias("row"), F.char_length(F.coalesce(text_col, F.lit(""))).alias("chars"),
                       F.bitwise_not(id_col).alias("order"), digest.alias("digest"))
    rows = rows.withColumn("maybe", maybe_repeated(repeated, bits, F.col("digest")))
    chosen = rows.where("maybe").groupBy("digest").agg(F.max(F.struct("chars", "order", "row")).alias("best"))
    return rows.where("NOT maybe").select("row.*").unionByName(chosen.select("best.row.*"))
