WITH days AS (
    SELECT campaign_id, budget_id, date, coalesce(sum(spent), 0)::BIGINT AS spent, max(estimated_budget) AS estimate
    FROM budget_log
    GROUP BY ALL
)
SELECT * EXCLUDE (estimate),
       (sum(spent) OVER (PARTITION BY campaign_id, budget_id ORDER BY date))::BIGINT AS spent_cumulative,
       max(estimate) OVER (PARTITION BY campaign_id, budget_id) AS estimated_budget,
       estimated_budget - least(spent_cumulative, estimated_budget) AS left_budget
FROM days
