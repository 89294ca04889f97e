"""Reading and checking the four source tables.

``read_sources`` loads ``cases``, ``restrictions``, ``case_links`` and
``complaints`` (Parquet folders or catalog tables), checks that every column the
jobs need is there, and stops with one error naming every
missing column.  Extra columns are kept: they pass through into the fact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caselens.functions.columns import is_ascii_digits

_TS = ("timestamp_ntz",)

# Columns each job relies on, with the accepted Spark type names.
REQUIRED_COLUMNS: dict[str, tuple[tuple[str, tuple[str, ...]], ...]] = {
    "cases": (
        ("case_id", ("string",)),
        ("customer_id", ("string",)),
        ("created_at", _TS),
        ("updated_at", _TS),
        ("case_type", ("string",)),
        ("channel", ("string",)),
        ("subtype", ("string",)),
        ("routing", ("string",)),
        ("reason", ("string",)),
        ("resolution_code", ("string",)),
    ),
    "restrictions": (
        ("restriction_key", ("bigint",)),
        ("user_id", ("bigint",)),
        ("restricted_at", _TS),
        ("infraction_type", ("string",)),
        ("rule_name", ("string",)),
        ("risk_level", ("string",)),
    ),
    "case_links": (
        ("case_id", ("string",)),
        ("external_ids", ("array<string>",)),
    ),
    "complaints": (
        ("external_id", ("bigint",)),
        ("received_at", _TS),
        ("status", ("string",)),
        ("complaint_text", ("string",)),
        ("improvement_text", ("string",)),
    ),
}

SOURCE_NAMES: tuple[str, ...] = tuple(REQUIRED_COLUMNS)


class SourceSchemaError(ValueError):
    """A source table lacks a column the jobs need."""


@dataclass(frozen=True)
class Sources:
    """The four source tables of one run."""

    cases: DataFrame
    restrictions: DataFrame
    case_links: DataFrame
    complaints: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"cases": self.cases, "restrictions": self.restrictions,
                "case_links": self.case_links, "complaints": self.complaints}


def _load(spark: SparkSession, location: str) -> DataFrame:
    if "/" in location or location.endswith(".parquet"):
        return spark.read.parquet(location)
    return spark.read.table(location)


def parquet_locations(folder: str) -> dict[str, str]:
    """Locations of the four tables stored as ``<name>.parquet`` in one folder."""
    folder = folder.rstrip("/")
    return {name: f"{folder}/{name}.parquet" for name in SOURCE_NAMES}


def validate_columns(tables: dict[str, DataFrame], spark: SparkSession) -> DataFrame:
    """One row per required column: whether the table has it and whether its type fits."""
    rows = []
    for table, required in REQUIRED_COLUMNS.items():
        fields = {f.name: f.dataType.simpleString() for f in tables[table].schema.fields}
        for column, types in required:
            present = column in fields
            rows.append((table, column, present, present and fields[column] in types))
    schema = T.StructType([
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("present", T.BooleanType(), False),
        T.StructField("type_ok", T.BooleanType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def check_columns(tables: dict[str, DataFrame]) -> None:
    """Raise ``SourceSchemaError`` naming every missing required column; ``validate_columns`` reports the types."""
    missing = [f"{table}.{column} is missing" for table, required in REQUIRED_COLUMNS.items()
               for column, _ in required if column not in tables[table].columns]
    if missing:
        raise SourceSchemaError("source tables do not fit the jobs: " + "; ".join(missing))


def read_sources(spark: SparkSession, locations: dict[str, str] | str, check: bool = True) -> Sources:
    """Read the four source tables, from a folder of ``<name>.parquet`` or a name-to-location map.

    A failed read raises; it never turns into an empty table.
    """
    if isinstance(locations, str):
        locations = parquet_locations(locations)
    missing = [n for n in SOURCE_NAMES if n not in locations]
    if missing:
        raise SourceSchemaError(f"no location given for {', '.join(missing)}")
    tables = {name: _load(spark, locations[name]) for name in SOURCE_NAMES}
    if check:
        check_columns(tables)
    return Sources(**tables)


def quarantine_reason(customer_id: str = "customer_id", created_at: str = "created_at"):
    """Why a cases row cannot enter the fact, or NULL when it can."""
    cid = F.col(customer_id)
    return (F.when(F.col(created_at).isNull(), F.lit("no_created_at"))
            .when(cid.isNull(), F.lit("no_customer_id"))
            .when(~is_ascii_digits(cid), F.lit("bad_customer_id")))


def split_quarantine(cases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split cases into rows with usable keys and quarantined rows, which keep every
    column and add ``quarantine_reason``."""
    tagged = cases.withColumn("quarantine_reason", quarantine_reason())
    good = tagged.where(F.col("quarantine_reason").isNull()).drop("quarantine_reason")
    bad = tagged.where(F.col("quarantine_reason").isNotNull())
    return good, bad
