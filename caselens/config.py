"""Settings of the complaint-monitoring reports.

Everything a deployment may want to change is a frozen dataclass: cohort
periods, scope allow-lists, topic keywords, SLA bands and the month domain of
the monthly series.  The defaults below are the values the reports are
defined with.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Case subtypes in scope of the regulator-complaint report.  Each code is a whole
# string; several contain commas and must never be split.
SCOPE_SUBTYPES: tuple[str, ...] = (
    "fco-return-consultas-bs",
    "fco-return-revision-manual-bs",
    "fco-return-revision-manual-lt",
    "fco-return-consultas-lt",
    "fco-post-shipped-revision-manual-bs",
    "fco-post-shipped-consultas-lt,fco-post-shipped-consultas-bs",
    "fco-post-shipped-consultas-lt,fco-post-shipped-revision-manual-lt",
    "fco-post-shipped-revision-manual-bs,fco-post-shipped-consultas-lt",
    "fco-post-shipped-revision-manual-bs,fco-post-shipped-consultas-bs",
    "fco-post-shipped-consultas-bs",
    "fco-post-shipped-consultas-lt",
    "fco-post-shipped-revision-manual-bs,fco-post-shipped-consultas-lt,fco-post-shipped-consultas-bs",
    "fco-post-shipped-revision-manual-lt,fco-post-shipped-consultas-bs",
    "fco-post-shipped-revision-manual-lt",
    "fco-pre-shipped-consultas-bs",
    "fco-pre-shipped-consultas-lt",
    "fraud_seller_user",
    "fraud_seller_user_bof",
    "fraude_com_oferta",
    "fco-pre-shipped-consultas-bs,fco-pre-shipped-revision-manual-bs",
    "fco-pre-shipped-revision-manual-bs",
    "guardianes_seller_post_shipped",
    "guardianes_seller_return",
    "quadrilha_autofertas_consultas",
    "assoc_ilicita_consultas",
    "fraude_user_bof",
)

# Infraction types of the fraud restrictions that are in scope (exact, case-sensitive).
SCOPE_INFRACTIONS: tuple[str, ...] = (
    "AUTO_OFERTAS_BUYER",
    "AUTO_OFERTAS_SELLER",
    "BOF_BIG_SELLERS",
    "BUYER_PROTECTION_PROGRAM",
    "CUENTA_LARANJA",
    "DANGEROUS_CROSSING",
    "EMPTY_BOX_SELLER_FRAUD",
    "FRAUDE_CUADRILLA",
    "FRAUDE_CUADRILLA_ORDER",
    "FRAUDE_ETIQUETA",
    "LABEL_COST_NO_ME_FRAUD",
    "LEGACY_MIGRATION",
    "SELF_OFFERS_MANUAL_CARDS",
    "SELLER_BONIFICATIONS_NON_EFFECTIVE_DELIVERIES",
    "SELLER_DIFFERENT_OR_DEFECTIVE_PRODUCT",
    "SELLER_FAILED_RETURNS_FRAUD",
    "SELLER_LONG_TAIL_PRE_SHIPPED",
    "SELLER_SHIPMENT_LABEL_FALSIFICATION",
    "SELLERS_SQUAD_FRAUD",
)

# Complaint topics and their keywords, matched as substrings of the lower-cased
# complaint text, without accent folding.
DEFAULT_TOPICS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Saldo / valores retidos", ("saldo", "valor retido", "reten")),
    ("Bloqueio / suspensao de conta", ("bloqueio", "suspens", "conta bloqueada")),
    ("Compra garantida", ("compra garantida",)),
    ("Antecipacao", ("antecipa",)),
    ("Reembolso / estorno", ("reembolso", "estorno", "devolu")),
    ("Falta de justificativa", ("sem justificativa", "sem motivo", "sem explica")),
    ("Atendimento / suporte", ("atendimento", "suporte", "protocolo")),
    ("Prazo / liberacao", ("prazo", "libera")),
)

# Report labels.
NOT_ANALYSED_STATUS = "Nao analisado"
OTHER_LABEL = "Outros"
NO_PRIOR_CONTACT = "Sem consulta previa"
WITH_PRIOR_CONTACT = "Com consulta previa"
PRIOR_CONTACT_LABELS: tuple[str, str] = (NO_PRIOR_CONTACT, WITH_PRIOR_CONTACT)

# SLA band labels, in report order.
BAND_NEGATIVE = "menos de 0 dias"
BAND_1_3 = "1 a 3 dias"
BAND_4_5 = "3 a 5 dias"
BAND_REST = "mais de 6 dias"
ALL_BANDS: tuple[str, ...] = (BAND_NEGATIVE, BAND_1_3, BAND_4_5, BAND_REST)
NON_NEGATIVE_BANDS: tuple[str, ...] = (BAND_1_3, BAND_4_5, BAND_REST)

# Verdict classes of a regulator status; outcome keys of a case resolution;
# card keys of a risk level.
VERDICTS: tuple[str, ...] = ("imp", "proc", "out", "nao")
ANALYSED_VERDICTS: tuple[str, ...] = ("imp", "proc", "out")
RESOLUTION_KEYS: tuple[str, ...] = ("Manteve", "Retirou", "Outros", "Sem")
CARD_KEYS: tuple[str, ...] = ("verde", "amarelo", "vermelho", "nulo")

# Month numbers shown by the monthly series (January to May).
REPORT_MONTHS: tuple[int, ...] = (1, 2, 3, 4, 5)
QUARTERS: dict[int, tuple[int, ...]] = {1: (1, 2, 3), 2: (4, 5)}

# Every selection of months that the report offers: all, each quarter, each month.
MONTH_SELECTIONS: tuple[tuple[int, ...], ...] = (REPORT_MONTHS, *QUARTERS.values(), *((m,) for m in REPORT_MONTHS))


@dataclass(frozen=True)
class CaseScope:
    """Which support cases belong to the regulator-complaint report."""

    case_type: str = "cc-commerce"
    channel: str = "casos_especiais_bacen"
    subtypes: tuple[str, ...] = SCOPE_SUBTYPES
    # (column, value) pairs that remove a case; a NULL column never removes it.
    excluded: tuple[tuple[str, str], ...] = (
        ("routing", "INCORRECT"),
        ("reason", "DERIVATION_TO_ANOTHER_SECTOR"),
    )


@dataclass(frozen=True)
class Cohort:
    """A reporting cohort: an inclusive range of creation days and a case scope."""

    start: dt.date
    end: dt.date | None = None
    scope: CaseScope = field(default_factory=CaseScope)
    infractions: tuple[str, ...] = SCOPE_INFRACTIONS

    def with_period(self, start: dt.date, end: dt.date | None) -> "Cohort":
        return replace(self, start=start, end=end)


CURRENT_COHORT = Cohort(start=dt.date(2026, 1, 1), end=None)
BASELINE_COHORT = Cohort(start=dt.date(2025, 1, 1), end=dt.date(2025, 5, 31))

# Days a stored fact snapshot stays valid after it is built.
FACT_TTL_DAYS = 20

# Caps of the two record lists and the preview width of a message.
MESSAGE_LIMIT = 200
MESSAGE_WIDTH = 280
IMPROVEMENT_LIMIT = 100
TOP_INFRACTIONS = 10
TOP_SUBTYPES = 15
PAGE_SIZE = 15


def select_months(quarter: int | None = None, month: int | None = None,
                  domain: tuple[int, ...] = REPORT_MONTHS) -> tuple[int, ...]:
    """Months picked by the report filters: a quarter wins over a month; neither gives all."""
    if quarter is not None:
        if quarter not in QUARTERS:
            raise ValueError(f"unknown quarter {quarter!r}")
        return tuple(m for m in QUARTERS[quarter] if m in domain)
    if month is not None:
        if month not in domain:
            raise ValueError(f"month {month!r} outside the month domain {domain}")
        return (month,)
    return tuple(domain)
