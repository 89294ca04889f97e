"""Running monthly verdict counts over a stream of complaint records.

Complaint records arrive over time, and a complaint id can arrive again with a
later record (a new status).  Each id must count once, at its latest record.

The stream's one stateful operator is a streaming aggregation keeping, per
external id, the greatest record seen so far (``max`` over a struct ordered by
receipt time, NULL oldest, then status) in Spark's state store.  Every
micro-batch hands the complete per-id table to ``foreachBatch``, which counts
ids per (month, verdict) cell with a built-in aggregate (partial counts before
the shuffle) and publishes the result.  Nothing runs in Python per record, and
exact repeated records change nothing.

The checkpoint holds the source offsets and the per-id state, so a restarted
query resumes where it stopped without counting anything twice.  The complete
result of each micro-batch is written to a new folder and published with a
commit record, so a reader never sees a half-written result.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.functions.columns import verdict_class

_RESULT = "month int, verdict string, complaints long"


def latest_per_complaint(records: DataFrame) -> DataFrame:
    """Per external id, the cell (month of receipt, verdict) of its latest record.

    Works on a batch or a streaming frame.  Records are ordered by receipt time with
    NULL oldest, then by status with NULL lowest; month and verdict follow from those
    two, so records tied on them fall in the same cell.
    """
    ranked = records.select(
        "external_id",
        F.struct(F.col("received_at").isNotNull().alias("has_time"), F.col("received_at").alias("time"),
                 F.col("status").isNotNull().alias("has_status"), F.col("status").alias("status"),
                 F.month("received_at").alias("month"), verdict_class("status").alias("verdict")).alias("_r"))
    latest = ranked.groupBy("external_id").agg(F.max("_r").alias("_r"))
    return latest.select("external_id", F.col("_r.month").alias("month"), F.col("_r.verdict").alias("verdict"))


def verdict_counts(latest: DataFrame) -> DataFrame:
    """(month, verdict, complaints) counts of a per-id latest-cell table."""
    return latest.groupBy("month", "verdict").agg(F.count(F.lit(1)).alias("complaints"))


def _publisher(out: str):
    def publish(latest: DataFrame, batch_id: int) -> None:
        spark = latest.sparkSession
        data = f"{out}/results/{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        verdict_counts(latest).write.mode("errorifexists").parquet(data)
        marker = spark.createDataFrame([(int(batch_id), data)], "batch_id long, path string")
        marker.coalesce(1).write.mode("errorifexists").json(f"{out}/commits/{batch_id:012d}-{uuid.uuid4().hex[:8]}")
    return publish


def stream_path(path: str) -> str:
    """A path a file stream can watch: a folder as it is, one file as a glob matching only it."""
    folder, _, name = path.rstrip("/").rpartition("/")
    if name.endswith(".parquet") and name:
        return f"{folder}/[{name[0]}]{name[1:]}"
    return path


def _extract_version(spark: SparkSession, source: str) -> str:
    """Length and time of a single file, so that an extract rewritten under its name starts a new
    state; empty for a folder, which only gains files."""
    files = spark.read.format("binaryFile").load(source).select("path", "length", "modificationTime").limit(2).collect()
    single = len(files) == 1 and files[0]["path"].rstrip("/").endswith("/" + source.rstrip("/").rpartition("/")[2])
    return f"#{files[0]['length']}#{files[0]['modificationTime']}" if single else ""


def complaint_verdict_counts(spark: SparkSession, source: str, checkpoint_root: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over everything available in ``source`` and return the counts.

    The checkpoint lives below ``checkpoint_root``, one per source, so running the
    job again resumes from the stored offsets and state.  Every waiting file is read in one
    batch unless ``max_files_per_trigger`` limits it.
    """
    tag = hashlib.sha1(f"{source}{_extract_version(spark, source)}".encode()).hexdigest()[:16]
    out = f"{checkpoint_root.rstrip('/')}/{tag}"
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    records = reader.parquet(stream_path(source))
    query = (latest_per_complaint(records).writeStream.outputMode("complete")
             .option("checkpointLocation", f"{out}/checkpoint")
             .foreachBatch(_publisher(out))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return read_published_counts(spark, out)


def read_published_counts(spark: SparkSession, out: str) -> DataFrame:
    """The latest published complete result, without cells that dropped to zero."""
    commits = spark.read.schema("batch_id long, path string").json(f"{out}/commits/*")
    latest = commits.orderBy(F.desc("batch_id"), F.desc("path")).first()
    if latest is None:
        return spark.createDataFrame([], _RESULT)
    return spark.read.schema(_RESULT).parquet(latest["path"]).where(F.col("complaints") > 0)
