-- uses: budget_burn_down
WITH days AS (
    SELECT *, (sum(spent) OVER (PARTITION BY campaign_id, budget_id))::BIGINT AS spent_total FROM budget_burn_down
)
SELECT DISTINCT ON (campaign_id, budget_id) campaign_id, budget_id, estimated_budget, date AS alert_date,
       spent_cumulative AS spent_at_alert, spent_total
FROM days
WHERE spent_cumulative > estimated_budget
ORDER BY campaign_id, budget_id, date
