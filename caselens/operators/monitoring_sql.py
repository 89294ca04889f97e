"""Plain SQL statements of the monitoring jobs, comparing every row with every other where the jobs sweep.

``topics_of`` is a function that the tests define by hand.
"""

from __future__ import annotations

from caselens.plans.fact_sql import CASE_FACT_CTES

# Daily cases of each rule against the 28 days before.
RULE_SURGE_ALERTS_SQL = CASE_FACT_CTES + """, daily AS (
  SELECT rule_name, created_date AS day, count(DISTINCT case_id) AS cases FROM fact WHERE rule_name IS NOT NULL GROUP BY ALL
), compared AS (
  SELECT d.rule_name, d.day, d.cases, coalesce(sum(b.cases), 0) / 28 AS expected
  FROM daily d LEFT JOIN daily b ON b.rule_name = d.rule_name AND b.day BETWEEN d.day - 28 AND d.day - 1
  GROUP BY ALL
)
SELECT *, cases >= 5 AND cases > expected + 3 * sqrt(expected) AS surge FROM compared WHERE day >= DATE '2026-01-29'"""

# Open cases of each team at the end of every day with a change.
TEAM_BACKLOG_DAILY_SQL = CASE_FACT_CTES + """, spans AS (
  SELECT DISTINCT case_id, coalesce(infraction_type, 'Outros') AS team, created_date,
    CASE WHEN resolution <> 'Sem analise' AND updated_date IS NOT NULL THEN greatest(updated_date, created_date) END AS closed_date
  FROM fact
), days AS (
  SELECT team, created_date AS day FROM spans UNION SELECT team, closed_date FROM spans WHERE closed_date IS NOT NULL
)
SELECT team, day, count(*) FILTER (WHERE created_date = day) AS opened, count(*) FILTER (WHERE closed_date = day) AS closed,
  count(*) FILTER (WHERE coalesce(closed_date > day, true)) AS open_cases,
  avg(day - created_date) FILTER (WHERE coalesce(closed_date > day, true)) AS mean_age,
  max(day - created_date) FILTER (WHERE coalesce(closed_date > day, true)) AS oldest_age
FROM days JOIN spans USING (team) WHERE created_date <= day GROUP BY team, day"""

# Contacts that lie between the restriction and the opening of a cohort case.
CONTACT_ESCALATION_RATES_SQL = CASE_FACT_CTES + """, escalated AS (
  SELECT DISTINCT h.case_id FROM cases h JOIN rep ON rep.customer_id = h.customer_id AND h.created_at < rep.created_at
  JOIN latest ON latest.case_id = rep.case_id AND latest.restricted_at < h.created_at
), kinds AS (
  SELECT DISTINCT case_id, CAST(date_trunc('month', created_at) AS DATE) AS opened, channel,
    CASE resolution_code WHEN 'Deactive' THEN 'Manteve' WHEN 'Accept' THEN 'Retirou' WHEN 'Next' THEN 'Outros' ELSE 'Sem analise' END AS resolution
  FROM cases QUALIFY rank() OVER (PARTITION BY case_id ORDER BY updated_at DESC NULLS LAST) = 1
)
SELECT opened, channel, resolution, count(*) AS contacts, count(e.case_id) AS escalated, round(count(e.case_id) / count(*) * 100, 1) AS escalated_pct
FROM kinds LEFT JOIN escalated e USING (case_id) GROUP BY ALL"""

# Words and phrases of complaints without a topic.
TOPIC_GAP_TERMS_SQL = CASE_FACT_CTES + r""", texts AS (
  SELECT DISTINCT case_id, complaint_text, len(topics_of(complaint_text)) = 0 AS untagged FROM fact WHERE complaint_text IS NOT NULL
), parts AS (
  SELECT case_id, untagged, regexp_extract_all(unnest(regexp_split_to_array(lower(complaint_text), '[^\pL\pM \t\n\r]+')), '[\pL\pM]+') AS w FROM texts
), terms AS (
  SELECT case_id, untagged, unnest(w || [w[i] || ' ' || w[i + 1] for i in range(1, len(w))]) AS term FROM parts
), counted AS (
  SELECT term, count(DISTINCT case_id) FILTER (WHERE untagged) AS untagged_cases, count(DISTINCT case_id) AS cases FROM terms GROUP BY term
)
SELECT *, row_number() OVER (ORDER BY untagged_cases DESC, term) AS rank FROM counted WHERE untagged_cases > 0"""
