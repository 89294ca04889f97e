"""Stored snapshots, expiry records, exports and the stream's restart."""

import datetime as dt
import json
import os
import tempfile

import pytest

from caselens.sources import sinks
from caselens.streaming.verdicts import complaint_verdict_counts


def test_snapshots_replace_and_expire(spark):
    root = tempfile.mkdtemp(prefix="facts-")
    first = spark.createDataFrame([(1, "a")], "k long, v string")
    second = spark.createDataFrame([(2, "b"), (3, None)], "k long, v string")
    s1 = sinks.materialize_fact(first, root, dt.datetime(2026, 1, 1, 8, 0))
    s2 = sinks.materialize_fact(second, root, dt.datetime(2026, 1, 2, 8, 0))
    assert sorted(r.k for r in sinks.read_current_fact(spark, root).collect()) == [2, 3]
    rec = sinks.expiry_record(s2, spark).collect()
    assert rec[0].expires_at == dt.datetime(2026, 1, 22, 8, 0) and rec[0].rows == 2
    assert s1.path != s2.path and os.path.isdir(s1.path)


def test_unpublished_snapshot_is_ignored(spark):
    root = tempfile.mkdtemp(prefix="facts-")
    sinks.materialize_fact(spark.createDataFrame([(1,)], "k long"), root, dt.datetime(2026, 1, 1))
    # A later run that stopped after writing data but before its record.
    spark.createDataFrame([(9,)], "k long").write.parquet(f"{root}/snapshots/zzz-unfinished")
    assert [r.k for r in sinks.read_current_fact(spark, root).collect()] == [1]


def test_export_keeps_nulls_and_stamps(spark):
    root = tempfile.mkdtemp(prefix="exports-")
    data = {"a": spark.createDataFrame([(1, None)], "x long, y string"),
            "b": spark.createDataFrame([], "x long")}
    manifest = {r.dataset: r for r in sinks.export_report(data, root, dt.datetime(2026, 3, 4, 5, 6)).collect()}
    assert manifest["a"].rows == 1 and manifest["b"].rows == 0
    assert manifest["a"].refreshed == "04/03/2026 05:06"
    run = os.listdir(f"{root}/runs")[0]
    folder = sinks.dataset_path(f"{root}/runs/{run}", "a")
    lines = [json.loads(line) for f in os.listdir(folder) if f.startswith("part-")
             for line in open(f"{folder}/{f}")]
    assert lines == [{"x": 1, "y": None}]


def test_missing_column_is_named(spark, data_dir):
    from caselens.sources.tables import SourceSchemaError, check_columns, read_sources
    src = read_sources(spark, f"{data_dir}/sf0.001").as_dict()
    src["cases"] = src["cases"].drop("subtype", "routing")
    with pytest.raises(SourceSchemaError, match="cases.subtype is missing.*cases.routing is missing"):
        check_columns(src)


def test_latest_of_two_snapshots_in_one_minute(spark, tmp_path):
    at = dt.datetime(2026, 1, 1)
    for n in range(4):
        sinks.materialize_fact(spark.range(n, n + 1), str(tmp_path), at)
        assert sinks.read_current_fact(spark, str(tmp_path)).first()[0] == n


def test_empty_dataset_has_a_folder(spark, tmp_path):
    sinks.export_report({"full": spark.range(2), "none": spark.range(0)}, str(tmp_path), dt.datetime(2026, 1, 1))
    assert len(list(tmp_path.glob("runs/*/dataset=none"))) == 1


def test_rewritten_extract_starts_a_new_count(spark, tmp_path):
    schema = "external_id long, received_at timestamp_ntz, status string"
    source = str(tmp_path / "complaints.parquet")
    counts = []
    for ids in ([1, 2], [1, 2, 3]):
        table = spark.createDataFrame([(i, dt.datetime(2026, 1, i), "pendente") for i in ids], schema).toPandas()
        table.to_parquet(source, coerce_timestamps="us")
        counts.append(sum(r["complaints"] for r in complaint_verdict_counts(spark, source, str(tmp_path / "state")).collect()))
    assert counts == [2, 3]
