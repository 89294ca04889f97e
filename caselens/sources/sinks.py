"""Writing the fact, its expiry record, quarantine tables and report exports.

Every write goes to a new folder, and a small record written after it publishes
it.  A run that stops half-way therefore leaves no published partial output, a
rerun publishes one complete snapshot, and nothing written earlier is ever
deleted: readers simply take the latest published record.  Expired snapshots
are left to the storage's own retention, which the expiry record informs.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caselens import config as C
from caselens.session import run_folder

EXPIRY_SCHEMA = T.StructType([
    T.StructField("built_at", T.TimestampNTZType(), False),
    T.StructField("expires_at", T.TimestampNTZType(), False),
    T.StructField("rows", T.LongType(), False),
])


def _stamp(as_of: dt.datetime) -> str:
    return f"{as_of:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Snapshot:
    path: str
    snapshot_id: str
    built_at: dt.datetime
    expires_at: dt.datetime
    rows: int


def materialize_fact(fact: DataFrame, root: str, as_of: dt.datetime,
                     ttl_days: int = C.FACT_TTL_DAYS) -> Snapshot:
    """Store ``fact`` as a new Parquet snapshot below ``root`` and publish it.

    The snapshot replaces the previous one in full for every reader of
    ``read_current_fact``; it is never appended to.  The expiry record
    (built_at, expires_at = as_of + ttl_days, rows) is written beside it, after the
    data, and is what publishes the snapshot.
    """
    spark = fact.sparkSession
    root = root.rstrip("/")
    snapshot_id = _stamp(as_of)
    path = f"{root}/snapshots/{snapshot_id}"
    fact.write.mode("errorifexists").parquet(path)
    rows = spark.read.parquet(path).count()
    expires = as_of + dt.timedelta(days=ttl_days)
    record = spark.createDataFrame([(as_of, expires, rows)], EXPIRY_SCHEMA).withColumn(
        "snapshot_id", F.lit(snapshot_id)).withColumn("published_ns", F.lit(time.time_ns()))
    record.coalesce(1).write.mode("errorifexists").json(f"{root}/commits/{snapshot_id}")
    return Snapshot(path, snapshot_id, as_of, expires, rows)


def expiry_record(snapshot: Snapshot, spark: SparkSession) -> DataFrame:
    """The stored expiry record of a snapshot."""
    root = snapshot.path.rsplit("/snapshots/", 1)[0]
    return read_commits(spark, root).where(F.col("snapshot_id") == snapshot.snapshot_id).select(
        "built_at", "expires_at", "rows")


def read_commits(spark: SparkSession, root: str) -> DataFrame:
    """Every published snapshot record below ``root``."""
    schema = T.StructType([*EXPIRY_SCHEMA.fields, T.StructField("snapshot_id", T.StringType(), False),
                           T.StructField("published_ns", T.LongType(), True)])
    return spark.read.schema(schema).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").json(
        f"{root.rstrip('/')}/commits/*")


def read_current_fact(spark: SparkSession, root: str) -> DataFrame:
    """The latest published fact snapshot below ``root``."""
    latest = (read_commits(spark, root)
              .orderBy(F.desc_nulls_last("published_ns"), F.desc("built_at"), F.desc("snapshot_id")).select("snapshot_id").first())
    if latest is None:
        raise FileNotFoundError(f"no published fact snapshot below {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/snapshots/{latest['snapshot_id']}")


def write_table(df: DataFrame, root: str, as_of: dt.datetime) -> str:
    """Write ``df`` as a new Parquet folder below ``root``; returns its path."""
    path = f"{root.rstrip('/')}/{_stamp(as_of)}"
    df.write.mode("errorifexists").parquet(path)
    return path


def stage_table(df: DataFrame, kind: str) -> DataFrame:
    """Write an intermediate result once as Parquet in a new folder below the session's
    shared folder and return a frame reading it back.

    A step whose result feeds several later branches would otherwise be recomputed,
    with its whole lineage and every scan of the large tables, once per branch.  Read
    back, it is a plain scan with column pruning, and a lost executor only repeats the
    work done since the write.
    """
    path = run_folder(df.sparkSession, f"stage/{kind}")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def refresh_stamp(as_of: dt.datetime) -> str:
    """Refresh stamp shown with the reports: dd/MM/yyyy HH:mm."""
    return as_of.strftime("%d/%m/%Y %H:%M")


def export_report(datasets: dict[str, DataFrame], root: str, as_of: dt.datetime) -> DataFrame:
    """Write every dataset as JSON lines (NULL fields kept) into one run folder, then
    publish the run with a manifest of (dataset, rows, refreshed).

    All datasets are written by one Spark job: each row becomes (dataset, JSON text)
    and the union is written partitioned by dataset, so dataset ``x`` lands in
    ``runs/<run>/dataset=x``.  The datasets' independent stages run side by side, and
    an aggregate shared by several datasets is computed once within the job.
    Readers take the latest manifest below ``root``/published, so all datasets of a
    run become visible together.  Returns the manifest.
    """
    if not datasets:
        raise ValueError("no dataset to export")
    spark = next(iter(datasets.values())).sparkSession
    root = root.rstrip("/")
    run_id = _stamp(as_of)
    stamp = refresh_stamp(as_of)
    path = f"{root}/runs/{run_id}"
    lines = None
    for name, df in datasets.items():
        line = df.select(F.lit(name).alias("dataset"),
                         F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                                   {"ignoreNullFields": "false"}).alias("value"))
        lines = line if lines is None else lines.unionByName(line)
    lines.write.mode("errorifexists").partitionBy("dataset").text(path)
    written = spark.read.schema("value string, dataset string").text(path).groupBy("dataset").count()
    filled = {r["dataset"] for r in written.select("dataset").collect()}  # one row per dataset
    for name in datasets.keys() - filled:
        spark.createDataFrame([], "value string").write.text(dataset_path(path, name))
    names = spark.createDataFrame([(n,) for n in datasets], "dataset string")
    manifest = (names.join(written, "dataset", "left")
                .select("dataset", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("rows"),
                        F.lit(stamp).alias("refreshed")))
    manifest.coalesce(1).write.mode("errorifexists").json(f"{root}/published/{run_id}")
    return spark.read.schema("dataset string, rows bigint, refreshed string").json(f"{root}/published/{run_id}")


def dataset_path(run_path: str, name: str) -> str:
    """Folder of one dataset inside an export run folder."""
    return f"{run_path.rstrip('/')}/dataset={name}"
