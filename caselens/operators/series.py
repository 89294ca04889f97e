"""Monthly series: zero-filled label-by-month grids and the series built on them.

Inputs are already aggregated counts (label, month, cases), so these steps move
at most (labels x months) rows.  Series are sums of distinct counts, never
recounts, so a case counted in two groups stays counted twice.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caselens import config as C
from caselens.functions import columns as X


def _month_array(months: Iterable[int]):
    return F.array(*[F.lit(int(m)) for m in months])


def dense_grid(counts: DataFrame, fixed: dict[str, Sequence[str]] | None = None,
               months: Iterable[int] = C.REPORT_MONTHS, keys: Sequence[str] | None = None,
               value: str = "cases") -> DataFrame:
    """Sum ``value`` into a zero-filled grid of label keys by month.

    ``fixed`` names the key columns whose values are a fixed list (rows with other
    values are dropped); otherwise ``keys`` are discovered from the rows inside the
    month domain.  Each key combination gets one row per month, with 0 for an empty
    cell.  Months are generated by ``explode`` of a literal array, so no join with a
    month table is needed.
    """
    months = list(months)
    inside = counts.where(F.col("month").isin(months))
    if fixed:
        key_cols = list(fixed)
        for col, values in fixed.items():
            inside = inside.where(F.col(col).isin(list(values)))
        spark = counts.sparkSession
        import itertools
        combos = list(itertools.product(*[list(v) for v in fixed.values()]))
        labels = spark.createDataFrame(combos, ", ".join(f"{c} string" for c in key_cols))
    else:
        key_cols = list(keys or [])
        labels = inside.select(*key_cols).distinct()
    grid = labels.select(*key_cols, F.explode(_month_array(months)).alias("month"))
    sums = inside.groupBy(*key_cols, "month").agg(F.sum(value).alias("_n"))
    return (grid.join(sums, [*key_cols, "month"], "left")
            .select(*key_cols, F.col("month").cast("int").alias("month"),
                    F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias(value)))


def dense_month_series(counts: DataFrame, label: str, months: Iterable[int] = C.REPORT_MONTHS,
                       labels: Sequence[str] | None = None) -> DataFrame:
    """(label, month, cases) grid of one count table; labels fixed or discovered."""
    renamed = counts.select(F.col(label).alias("label"), "month", "cases")
    if labels is not None:
        return dense_grid(renamed, {"label": labels}, months)
    return dense_grid(renamed, None, months, keys=["label"])


def labelled_grids(by_infraction: DataFrame, by_rule: DataFrame, by_subtype: DataFrame, by_verdict: DataFrame) -> DataFrame:
    """The grids of the four label counts in one table, told apart by ``source``."""
    counts = {"cases_by_infraction": (by_infraction, "infraction"), "cases_by_rule": (by_rule, "rule_name"),
              "cases_by_subtype": (by_subtype, "subtype"), "cases_by_verdict": (by_verdict, "verdict")}
    rows = [df.select(F.lit(name).alias("source"), F.col(label).alias("label"), "month", "cases") for name, (df, label) in counts.items()]
    return dense_grid(reduce(DataFrame.unionByName, rows), keys=["source", "label"])


def resolution_series(by_resolution_card: DataFrame, months=C.REPORT_MONTHS) -> DataFrame:
    """Four monthly series by outcome key, summed over cards and resolutions."""
    keyed = by_resolution_card.select(X.resolution_key("resolution").alias("resolution_key"), "month", "cases")
    return dense_grid(keyed, {"resolution_key": C.RESOLUTION_KEYS}, months)


def card_series_by_outcome(by_resolution_card: DataFrame, months=C.REPORT_MONTHS) -> DataFrame:
    """Card series for lifted and kept cases: outcome x card key x month."""
    keyed = by_resolution_card.select(X.resolution_key("resolution").alias("outcome"),
                                      X.card_key("card").alias("card_key"), "month", "cases")
    return dense_grid(keyed, {"outcome": ("Retirou", "Manteve"), "card_key": C.CARD_KEYS}, months)


def card_series_of(by_resolution_card: DataFrame, outcome: str, months=C.REPORT_MONTHS) -> DataFrame:
    """The card series of one outcome, as (label, month, cases)."""
    series = card_series_by_outcome(by_resolution_card, months).where(F.col("outcome") == outcome)
    return series.select(F.col("card_key").alias("label"), "month", "cases")


def infraction_top_series(by_infraction: DataFrame, k: int = C.TOP_INFRACTIONS, months=C.REPORT_MONTHS,
                          other: str = C.OTHER_LABEL, on_collision: str = "replace") -> DataFrame:
    """The ``k`` largest infraction types over the month domain, plus a remainder series.

    Ties in the ranking go to the label.  The remainder ``other`` always exists.  When
    ``other`` is itself among the ``k`` largest, ``on_collision='replace'`` drops its
    own cases in favour of the remainder; ``'merge'`` adds them to it.
    """
    if on_collision not in ("replace", "merge"):
        raise ValueError("on_collision is 'replace' or 'merge'")
    months = list(months)
    inside = by_infraction.where(F.col("month").isin(months)).select(
        F.col("infraction").alias("label"), "month", "cases")
    totals = inside.groupBy("label").agg(F.sum("cases").alias("_total"))
    # At most k rows: safe to broadcast.
    top = totals.orderBy(F.desc("_total"), F.asc("label")).limit(k).select("label", F.lit(True).alias("_top"))
    tagged = inside.join(F.broadcast(top), "label", "left")
    is_top = F.coalesce(F.col("_top"), F.lit(False))
    if on_collision == "replace":
        tagged = tagged.where(~(is_top & (F.col("label") == other)))
    relabelled = tagged.select(F.when(is_top & (F.col("label") != other), F.col("label")).otherwise(F.lit(other))
                               .alias("label"), "month", "cases")
    kept = top.where(F.col("label") != other).select("label").unionByName(
        counts_label_literal(by_infraction, other))
    grid = kept.select("label", F.explode(_month_array(months)).alias("month"))
    sums = relabelled.groupBy("label", "month").agg(F.sum("cases").alias("_n"))
    return (grid.join(sums, ["label", "month"], "left")
            .select("label", F.col("month").cast("int").alias("month"),
                    F.coalesce("_n", F.lit(0)).cast("long").alias("cases")))


def counts_label_literal(df: DataFrame, label: str) -> DataFrame:
    """A one-row frame holding ``label`` in a column named ``label``."""
    return df.sparkSession.range(1).select(F.lit(label).alias("label"))


_LEGS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("restriction_regulator", "band_restriction_regulator", C.ALL_BANDS),
    ("restriction_case", "band_restriction_case", C.NON_NEGATIVE_BANDS),
    ("regulator_case", "band_regulator_case", C.NON_NEGATIVE_BANDS),
)


def sla_series(by_sla_bands: DataFrame, months=C.REPORT_MONTHS) -> DataFrame:
    """Three monthly band distributions, one per elapsed leg.

    Only the restriction-to-regulator leg shows the negative band; negative cases of
    the other legs fall outside their label domain and vanish.
    """
    parts = []
    for leg, col, bands in _LEGS:
        legged = by_sla_bands.select(F.lit(leg).alias("leg"), F.col(col).alias("band"), "month", "cases")
        parts.append(dense_grid(legged, {"leg": (leg,), "band": bands}, months))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("leg", "band", "month", "cases")


def verdict_series(by_verdict: DataFrame, months=C.REPORT_MONTHS) -> DataFrame:
    """Verdicts imp, proc, out, nao by month, zero-filled."""
    return dense_grid(by_verdict, {"verdict": C.VERDICTS}, months).select("verdict", "month", "cases")


def verdict_wide(by_verdict: DataFrame, months=C.REPORT_MONTHS) -> DataFrame:
    """One row per month with a column per verdict class, 0 when absent."""
    dense = verdict_series(by_verdict, months)
    return dense.groupBy("month").agg(*[
        F.sum(F.when(F.col("verdict") == v, F.col("cases")).otherwise(0)).cast("long").alias(v)
        for v in C.VERDICTS])


def verdict_monthly_totals(by_verdict: DataFrame, months=C.REPORT_MONTHS) -> DataFrame:
    """Per month: total over all verdicts and analysed = imp + proc + out."""
    w = verdict_wide(by_verdict, months)
    return w.select("month", (F.col("imp") + F.col("proc") + F.col("out") + F.col("nao")).alias("total"),
                    (F.col("imp") + F.col("proc") + F.col("out")).alias("analysed"))


def baseline_monthly_series(base_by_verdict: DataFrame, months=C.REPORT_MONTHS) -> DataFrame:
    """Prior-year per month: total, analysed, upheld (proc) and rejected (imp)."""
    w = verdict_wide(base_by_verdict, months)
    return w.select("month", (F.col("imp") + F.col("proc") + F.col("out") + F.col("nao")).alias("total"),
                    (F.col("imp") + F.col("proc") + F.col("out")).alias("analysed"),
                    F.col("proc").alias("upheld"), F.col("imp").alias("rejected"))


def top_labels(series: DataFrame, label: str, k: int = C.TOP_SUBTYPES, months=C.REPORT_MONTHS,
               total: str = "total") -> DataFrame:
    """The ``k`` labels with the largest totals over the month domain, ranked."""
    totals = (series.where(F.col("month").isin(list(months)))
              .groupBy(label).agg(F.sum("cases").cast("long").alias(total)))
    top = totals.orderBy(F.desc(total), F.asc(label)).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc(total), F.asc(label))).cast("int"))


def rank_series(series: DataFrame, months: Sequence[int], label: str = "label") -> DataFrame:
    """Labels ranked by their total over the chosen months, zero totals dropped,
    with one row per label and chosen month."""
    chosen = series.where(F.col("month").isin(list(months)))
    totals = chosen.groupBy(label).agg(F.sum("cases").cast("long").alias("total")).where(F.col("total") > 0)
    totals = totals.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("total"), F.asc(label)))
                               .cast("int"))
    return chosen.join(totals, label).select(label, "month", "cases", "total", "rank")


def label_domain(series: DataFrame, label: str = "label", exclude: Iterable[str] = ()) -> DataFrame:
    """Distinct labels in code-point order with a 1-based position."""
    labels = series.select(label).distinct()
    ex = list(exclude)
    if ex:
        labels = labels.where(~F.col(label).isin(ex))
    return labels.withColumn("position", F.row_number().over(Window.orderBy(label)).cast("int"))
