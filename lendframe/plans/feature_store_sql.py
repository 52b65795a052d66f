"""DuckDB reference query for ``refresh_feature_store``: a full rebuild compared with a snapshot at the cutoff."""

from lendframe.plans.shared_sql import DISTINCT_REPAYMENTS

_FULL_REBUILD = f"""
SELECT loan_id, customer_id, credit_score, count(*) OVER (PARTITION BY customer_id) AS total_loans,
       coalesce(postings, 0) AS postings, coalesce(late, 0) AS late_payment_count, max_dpd
FROM (FROM loan_applications WHERE {{arrived}})
LEFT JOIN (
    SELECT customer_id, first(credit_score ORDER BY bureau_pull_date DESC NULLS LAST, credit_id DESC) AS credit_score
    FROM credit_history WHERE {{arrived}} GROUP BY customer_id
) USING (customer_id)
LEFT JOIN (
    SELECT loan_id, count(*) AS postings, count(*) FILTER (is_late) AS late, max(days_past_due) AS max_dpd
    FROM {DISTINCT_REPAYMENTS} WHERE {{arrived}} GROUP BY loan_id
) USING (loan_id)
"""

REFRESHED_FEATURE_STORE = f"""
SELECT rebuilt.*,
       CASE WHEN at_cutoff.loan_id IS NULL THEN 'inserted' WHEN rebuilt IS DISTINCT FROM at_cutoff THEN 'updated'
            ELSE 'unchanged' END AS change
FROM ({_FULL_REBUILD.format(arrived="true")}) rebuilt
LEFT JOIN ({_FULL_REBUILD.format(arrived="created_at IS NULL OR created_at < '2025-12-01'")}) at_cutoff
    ON rebuilt.loan_id = at_cutoff.loan_id
"""
