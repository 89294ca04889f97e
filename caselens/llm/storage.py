"""Intermediate tables in the session's shared folder, and the words of a text."""

from __future__ import annotations

from pyspark.sql import DataFrame

from caselens.session import run_folder

# The ASCII white space that separates words: space, tab, line feed, vertical tab,
# form feed, carriage return.  ``bytes.split()`` separates at the same characters.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared folder and read it back.

    Later steps then start from files every executor can read, so a lost executor
    repeats none of the work before them.
    """
    path = run_folder(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
