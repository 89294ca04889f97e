"""Plain SQL statements of the breakdowns over the case fact, counting distinct cases directly.

``verdict_of`` and ``card_label`` are functions that the tests define by hand.
"""

from __future__ import annotations

from caselens.plans.fact_sql import CASE_FACT_CTES


def _options(value: str) -> str:
    return f"unnest(CASE WHEN coalesce({value}, '') = '' THEN [''] ELSE ['', {value}] END)"


_CARD_KEY = "CASE WHEN card LIKE '%amarelo%' THEN 'amarelo' WHEN card LIKE '%vermelho%' THEN 'vermelho' WHEN card LIKE '%verde%' THEN 'verde' END"


def _cases_where(condition: str, name: str) -> str:
    return f"count(DISTINCT case_id) FILTER (WHERE {condition}) AS {name}"


# Distinct cases for every combination of filter settings.
CROSS_FILTER_KPIS_SQL = CASE_FACT_CTES + f""", keyed AS (
  SELECT *, {_CARD_KEY} AS card_key, verdict_of(status) AS verdict FROM fact WHERE month BETWEEN 1 AND 5
), by_rule AS (SELECT *, {_options("rule_name")} AS f_rule FROM keyed
), by_subtype AS (SELECT *, {_options("subtype")} AS f_subtype FROM by_rule
), by_card AS (SELECT *, {_options("card_key")} AS f_card FROM by_subtype
), by_team AS (SELECT *, {_options("infraction_type")} AS f_team FROM by_card)
SELECT month, f_rule AS rule, f_subtype AS subtype, f_card AS card, f_team AS team, count(DISTINCT case_id) AS cases,
  {_cases_where("resolution = 'Retirou'", "lifted")}, {_cases_where("resolution = 'Manteve'", "kept")},
  {_cases_where("resolution = 'Outros'", "other")}, {_cases_where("resolution = 'Sem analise'", "open")},
  {", ".join(_cases_where(f"verdict = '{v}'", v) for v in ("imp", "proc", "out", "nao"))}
FROM by_team GROUP BY month, f_rule, f_subtype, f_card, f_team"""

# Restrictions, disputes and their outcomes per detection rule.
RULE_DISPUTE_RATES_SQL = CASE_FACT_CTES + f""", rules AS (
  SELECT rule_name, count(*) AS restrictions, count(*) FILTER (WHERE restriction_key IN (SELECT restriction_key FROM latest)) AS disputed
  FROM rs WHERE rule_name IS NOT NULL GROUP BY rule_name
), outcomes AS (
  SELECT rule_name, count(DISTINCT case_id) AS cases, {_cases_where("resolution = 'Retirou'", "lifted")},
    {_cases_where("verdict_of(status) <> 'nao'", "analysed")}, {_cases_where("verdict_of(status) = 'proc'", "upheld")}
  FROM fact GROUP BY rule_name
)
SELECT rule_name, restrictions, disputed, coalesce(cases, 0) AS cases, coalesce(lifted, 0) AS lifted, coalesce(analysed, 0) AS analysed, coalesce(upheld, 0) AS upheld,
  round(disputed / restrictions * 100, 1) AS disputed_pct, round(lifted / nullif(cases, 0) * 100, 1) AS lifted_pct,
  round(upheld / nullif(analysed, 0) * 100, 1) AS upheld_pct
FROM rules LEFT JOIN outcomes USING (rule_name)"""

# Every complaint message with its place in the list and its page of 15.
COMPLAINT_ARCHIVE_SQL = CASE_FACT_CTES + """, listed AS (
  SELECT row_number() OVER (ORDER BY created_date DESC, case_id, complaint_text) AS position, * FROM fact WHERE complaint_text <> ''
)
SELECT position, (position + 14) // 15 AS page, customer_id AS seller, case_id,
  replace(replace(complaint_text, chr(10), ' '), chr(13), '') AS message FROM listed"""
