"""Shared test helpers: bag comparison of result rows and DuckDB views."""

import collections
import decimal

import duckdb

from caselens.config import DEFAULT_TOPICS


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


def bag(rows):
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def elapsed_label(start, end):
    if start is None or end is None:
        return None
    days, years = (end.date() - start.date()).days, end.year - start.year
    number, unit = (years, "anos") if days >= 365 else (12 * years + end.month - start.month, "meses") if days >= 30 else (days, "dias")
    return f"{number} {unit}"


def verdict_of(status):
    text = ("Nao analisado" if status is None else status).lower()
    found = [key for word, key in (("improcedente", "imp"), ("procedente", "proc")) if word in text]
    return (found + ["out"] * text.startswith("encerrada") + ["nao"])[0]


def card_label(level):
    colours = dict(enumerate(("verde", "amarelo", "vermelho"), 1))
    return None if level is None else f"Cartao {colours[int(level)]}" if int(level) in colours else str(int(level))


def topics_of(text):
    return [topic for topic, words in DEFAULT_TOPICS if any(w in (text or "").lower() for w in words)]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """Views of a folder's tables, and the label functions that the library's SQL statements call."""
    con = duckdb.connect()
    for f, args, result in ((elapsed_label, ["TIMESTAMP", "TIMESTAMP"], "VARCHAR"), (verdict_of, ["VARCHAR"], "VARCHAR"),
                            (card_label, ["VARCHAR"], "VARCHAR"), (topics_of, ["VARCHAR"], "VARCHAR[]")):
        con.create_function(f.__name__, f, args, result, null_handling="special")
    for t in ("cases", "restrictions", "case_links", "complaints"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def assert_same(df, con, sql):
    rel = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    got, want = bag(df.collect()), bag(rel.fetchall())
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
