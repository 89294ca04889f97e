"""Column expressions shared by the jobs.

Every function returns a native Spark ``Column``; nothing here runs Python per
row, so the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caselens import config as C


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(c: Column | str, what: str) -> Column:
    """Read a string as a 64-bit integer; NULL stays NULL and anything else that
    is not an integer stops the job, whatever the session's ANSI setting."""
    c = _col(c)
    parsed = F.trim(c).try_cast("long")
    return (F.when(c.isNull(), F.lit(None).cast("long"))
            .when(parsed.isNull(), F.raise_error(F.concat(F.lit(f"{what} is not an integer: "), c)).cast("long"))
            .otherwise(parsed))


def first_external_id(ids: Column | str) -> Column:
    """First element of a list of external ids, brackets removed, as a long.

    NULL or empty list, NULL element or a remainder that is not an integer give NULL.
    """
    first = F.get(_col(ids), 0)
    return F.trim(F.translate(first, "[]", "")).try_cast("long")


def day_gap(end: Column | str, start: Column | str) -> Column:
    """Signed difference in calendar days, times of day ignored."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def clamped_day_gap(end: Column | str, start: Column | str) -> Column:
    """``day_gap`` with negative values raised to 0; NULL stays NULL."""
    d = day_gap(end, start)
    return F.when(d < 0, F.lit(0)).otherwise(d).cast("long")


def calendar_gap(end: Column | str, start: Column | str, unit: str) -> Column:
    """Number of year or month boundaries crossed between two days."""
    e, s = F.to_date(_col(end)), F.to_date(_col(start))
    years = F.year(e) - F.year(s)
    if unit == "year":
        return years
    if unit == "month":
        return years * 12 + F.month(e) - F.month(s)
    raise ValueError(f"unknown unit {unit!r}")


def elapsed_label(end: Column | str, start: Column | str, missing: str | None = None) -> Column:
    """'<Y> anos' from 365 days, '<M> meses' from 30 days, else '<d> dias'.

    Years and months count calendar boundaries.  A NULL start gives ``missing``;
    a NULL end gives NULL.
    """
    end, start = _col(end), _col(start)
    d = day_gap(end, start)
    label = (F.when(d >= 365, F.concat(calendar_gap(end, start, "year").cast("string"), F.lit(" anos")))
             .when(d >= 30, F.concat(calendar_gap(end, start, "month").cast("string"), F.lit(" meses")))
             .otherwise(F.concat(d.cast("string"), F.lit(" dias"))))
    if missing is None:
        return label
    return F.when(start.isNull(), F.lit(missing)).otherwise(label)


def sla_band(days: Column | str) -> Column:
    """SLA band of a day gap: below 0, 1-3, 4-5; anything else (0, 6+, NULL) is the last band."""
    d = _col(days)
    return (F.when(d < 0, F.lit(C.BAND_NEGATIVE))
            .when(d.between(1, 3), F.lit(C.BAND_1_3))
            .when(d.between(4, 5), F.lit(C.BAND_4_5))
            .otherwise(F.lit(C.BAND_REST)))


def risk_card(level: Column | str) -> Column:
    """Risk level 1, 2, 3 as a coloured card; other integers as text; NULL stays NULL.

    A risk level that is not an integer stops the job.
    """
    n = strict_long(level, "risk_level")
    return (F.when(n == 1, F.lit("Cartao verde"))
            .when(n == 2, F.lit("Cartao amarelo"))
            .when(n == 3, F.lit("Cartao vermelho"))
            .otherwise(n.cast("string")))


def card_key(card: Column | str) -> Column:
    """First of 'amarelo', 'vermelho', 'verde' found in the lower-cased card, else 'nulo'."""
    s = F.lower(_col(card))
    return (F.when(s.contains("amarelo"), F.lit("amarelo"))
            .when(s.contains("vermelho"), F.lit("vermelho"))
            .when(s.contains("verde"), F.lit("verde"))
            .otherwise(F.lit("nulo")))


def resolution_label(code: Column | str) -> Column:
    """Case-sensitive outcome of a resolution code; anything unknown is 'Sem analise'."""
    c = _col(code)
    return (F.when(c == "Deactive", F.lit("Manteve"))
            .when(c == "Accept", F.lit("Retirou"))
            .when(c == "Next", F.lit("Outros"))
            .otherwise(F.lit("Sem analise")))


def resolution_key(label: Column | str) -> Column:
    """Outcome key of a resolution label, ignoring case."""
    s = F.lower(_col(label))
    return (F.when(s.startswith("manteve"), F.lit("Manteve"))
            .when(s.startswith("retirou"), F.lit("Retirou"))
            .when(s.startswith("outro"), F.lit("Outros"))
            .otherwise(F.lit("Sem")))


def report_status(status: Column | str) -> Column:
    """Regulator status as reported: NULL means the complaint was never analysed."""
    return F.coalesce(_col(status), F.lit(C.NOT_ANALYSED_STATUS))


def verdict_class(status: Column | str) -> Column:
    """Verdict of a status, first match on the lower-cased text:
    'improcedente' is imp, 'procedente' is proc, prefix 'encerrada' is out, else nao."""
    s = F.lower(report_status(status))
    return (F.when(s.contains("improcedente"), F.lit("imp"))
            .when(s.contains("procedente"), F.lit("proc"))
            .when(s.startswith("encerrada"), F.lit("out"))
            .otherwise(F.lit("nao")))


def status_detail(status: Column | str) -> Column:
    """Detail class of a status, independent of the verdict: inconclusive,
    cancelled, unregulated or NULL."""
    s = F.lower(report_status(status))
    return (F.when(s.contains("conclusi"), F.lit("inconclusive"))
            .when(s.contains("cancelad"), F.lit("cancelled"))
            .when(s.contains("regulad") & ~s.contains("impro") & ~s.contains("proced"), F.lit("unregulated")))


def is_analysed_baseline(status: Column | str) -> Column:
    """Headline rule of the prior-year totals: lower-cased status starts with 'encerrada'."""
    return F.lower(_col(status)).startswith("encerrada")


def is_upheld(status: Column | str) -> Column:
    """Lower-cased status contains 'procedente' but not 'improcedente'."""
    s = F.lower(_col(status))
    return s.contains("procedente") & ~s.contains("improcedente")


def prior_contact_label(n: Column | str) -> Column:
    """'Sem consulta previa' for 0 prior contacts, otherwise 'Com consulta previa'."""
    return F.when(_col(n) == 0, F.lit(C.NO_PRIOR_CONTACT)).otherwise(F.lit(C.WITH_PRIOR_CONTACT))


def text_preview(c: Column | str, width: int | None = None) -> Column:
    """One-line text: first ``width`` characters, line feeds to spaces, carriage returns removed."""
    c = _col(c)
    if width is not None:
        c = F.substring(c, 1, width)
    return F.translate(c, "\n\r", " ")


def short_id(c: Column | str, width: int = 16) -> Column:
    """First characters of an id followed by '...'."""
    return F.concat(F.substring(_col(c), 1, width), F.lit("..."))


def percent(n: Column | str, d: Column | str, on_zero: float | None = None) -> Column:
    """``n / d * 100`` rounded half up to one decimal; ``on_zero`` for a zero denominator."""
    v = F.round(F.try_divide(_col(n), _col(d)) * 100, 1)
    if on_zero is None:
        return v
    return F.coalesce(v, F.lit(float(on_zero)))


def percent_half_even(n: Column | str, d: Column | str, on_zero: float | None = 0.0) -> Column:
    """``n / d * 100`` rounded half to even to one decimal (the headline upheld rate)."""
    v = F.bround(F.try_divide(_col(n), _col(d)) * 100, 1)
    if on_zero is None:
        return v
    return F.coalesce(v, F.lit(float(on_zero)))


def percent_change(current: Column | str, base: Column | str) -> Column:
    """Relative change as text: '+20.0%', '-5.3%', or 'n/d' when the base is 0."""
    c, b = _col(current), _col(base)
    v = F.round(F.try_divide(c - b, b) * 100, 1) + F.lit(0.0)  # no negative zero
    sign = F.when(v >= 0, F.lit("+")).otherwise(F.lit(""))
    return (F.when((b == 0) | b.isNull(), F.lit("n/d"))
            .otherwise(F.concat(sign, F.format_string("%.1f", v), F.lit("%"))))


def point_change(current: Column | str, base: Column | str) -> Column:
    """Difference of two rates in percentage points: '+1.5 p.p.', or 'n/d' when the base is 0."""
    c, b = _col(current), _col(base)
    d = F.round(c - b, 1)
    sign = F.when(c - b >= 0, F.lit("+")).otherwise(F.lit(""))
    return (F.when((b == 0) | b.isNull(), F.lit("n/d"))
            .otherwise(F.concat(sign, F.format_string("%.1f", d), F.lit(" p.p."))))


def direction(current: Column | str, base: Column | str) -> Column:
    """'up' when current is at least the base, else 'dn'."""
    return F.when(_col(current) >= _col(base), F.lit("up")).otherwise(F.lit("dn"))


def is_ascii_digits(c: Column | str) -> Column:
    """True for a non-empty string made only of the digits 0-9."""
    return _col(c).rlike(r"^[0-9]+\z")
