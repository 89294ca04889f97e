"""Search and paging over the message lists.

The capped list holds at most a few hundred rows (the newest messages), so the
unpartitioned windows of ``message_page`` never see more than that.  The archive
holds every message and is numbered without such a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caselens import config as C
from caselens.functions import columns as X
from caselens.operators.filters import search_messages
from caselens.operators.metrics import newest_first
from caselens.sources.sinks import stage_table


def message_page(messages: DataFrame, query: str | None = None, page: int = 1,
                 size: int = C.PAGE_SIZE) -> DataFrame:
    """One page of the searched list: position, ids, short case id, message, the number
    of hits ``n`` and the page shown, clamped to 1..max(1, ceil(n / size))."""
    hits = search_messages(messages, query)
    whole = Window.partitionBy()
    numbered = (hits.withColumn("position", F.row_number().over(Window.orderBy("rank")).cast("int"))
                .withColumn("n", F.count(F.lit(1)).over(whole).cast("long")))
    pages = F.greatest(F.lit(1), F.ceil(F.col("n") / F.lit(size)))
    shown = F.least(F.greatest(F.lit(int(page)), F.lit(1)), pages).cast("int")
    return (numbered.withColumn("page", shown)
            .where((F.col("position") > (F.col("page") - 1) * size) & (F.col("position") <= F.col("page") * size))
            .select("position", "seller", "case_id", X.short_id("case_id").alias("case_short"), "message",
                    "n", "page"))


def numbered(rows: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``rows`` with their place in the whole order, from 1 without gaps; equal rows take successive places.

    The sort deals the rows to partitions by ranges of the order.  A row's place is its place in
    its partition plus the sizes of the partitions before it, so no task sees all rows.
    """
    # The upper bits of this id are the partition, the lower 33 the place in it; stored, they no longer change.
    placed = stage_table(rows.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("_id", 33).alias("_part")
    sizes = placed.groupBy(part).agg(F.count("*").alias("_size"))  # one row a partition
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    return (placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_before") + F.col("_id").bitwiseAND((1 << 33) - 1) + 1).drop("_id", "_part", "_before"))


def store_archive(fact: DataFrame, path: str, size: int = C.PAGE_SIZE) -> str:
    """Write every non-empty complaint text of the fact below ``path``, numbered newest first in pages of ``size``.

    Each file holds one stretch of the list, and its footer the lowest and highest page: ``archive_page`` opens
    only the files, and in them the row groups, that can hold the page.
    """
    rows = fact.where("complaint_text IS NOT NULL AND complaint_text <> ''").select("created_date", "customer_id", "case_id", "complaint_text")
    listed = numbered(rows, newest_first("complaint_text"))
    listed.select("position", F.ceil(F.col("position") / size).cast("long").alias("page"), F.col("customer_id").cast("string").alias("seller"),
                  "case_id", X.text_preview("complaint_text").alias("message")).write.parquet(path)
    return path


def archive_page(spark: SparkSession, path: str, page: int) -> DataFrame:
    """One page of a stored archive, in order."""
    return spark.read.parquet(path).where(F.col("page") == page).orderBy("position")
