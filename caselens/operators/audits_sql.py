"""Plain SQL statements of the source audits, over tables named ``cases``, ``restrictions``, ``case_links`` and ``complaints``."""

from __future__ import annotations

from caselens.plans.fact_sql import COHORT_SQL, LINKS_SQL, SCOPED_RESTRICTIONS_SQL

# Cohort cases and complaints by whether they match, with their share of the side.
COMPLAINT_MATCH_AUDIT_SQL = f"""WITH cohort AS ({COHORT_SQL}
), links AS ({LINKS_SQL}
), of_case AS (
  SELECT 'case' AS side, CASE
    WHEN case_id IN (SELECT case_id FROM links JOIN complaints USING (external_id)) THEN 'matched'
    WHEN case_id IN (SELECT case_id FROM links WHERE external_id IS NOT NULL) THEN 'no_complaint'
    WHEN case_id IN (SELECT case_id FROM links) THEN 'no_id'
    ELSE 'no_link' END AS outcome
  FROM (SELECT DISTINCT case_id FROM cohort)
), of_complaint AS (
  SELECT 'complaint', CASE WHEN external_id IN (SELECT external_id FROM links WHERE case_id IN (SELECT case_id FROM cases) AND external_id IS NOT NULL)
    THEN 'linked' ELSE 'unlinked' END
  FROM (SELECT DISTINCT external_id FROM complaints)
), outcomes AS (
  SELECT * FROM (VALUES ('case', 'matched'), ('case', 'no_complaint'), ('case', 'no_id'), ('case', 'no_link'),
                        ('complaint', 'linked'), ('complaint', 'unlinked')) AS o(side, outcome)
), counted AS (SELECT side, outcome, count(*) AS n FROM (SELECT * FROM of_case UNION ALL SELECT * FROM of_complaint) GROUP BY ALL)
SELECT side, outcome, coalesce(n, 0) AS n, round(coalesce(n, 0) / nullif(sum(n) OVER (PARTITION BY side), 0) * 100, 1) AS pct
FROM outcomes LEFT JOIN counted USING (side, outcome)"""

# Distinct cases opened and restrictions applied per seller text and day.
SELLER_CONTACT_HISTORY_SQL = f"""WITH scoped AS ({SCOPED_RESTRICTIONS_SQL}
), opened AS (
  SELECT customer_id AS seller, CAST(created_at AS DATE) AS day, count(DISTINCT case_id) AS cases
  FROM cases WHERE customer_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
), sellers AS (SELECT seller FROM opened UNION SELECT CAST(user_id AS VARCHAR) FROM scoped WHERE user_id IS NOT NULL
), applied AS (
  SELECT seller, CAST(restricted_at AS DATE) AS day, count(*) AS restrictions
  FROM sellers JOIN scoped ON user_id = CASE WHEN regexp_full_match(seller, '[0-9]+') THEN TRY_CAST(seller AS BIGINT) END GROUP BY ALL
)
SELECT seller, day, coalesce(cases, 0) AS cases, coalesce(restrictions, 0) AS restrictions FROM opened FULL JOIN applied USING (seller, day)"""
