-- uses: campaign_headers
SELECT campaign_id, h.estimated_budget, approved_budget, real_spent_budget, count(budget_id) AS entries,
       coalesce(sum(spent), 0)::BIGINT AS logged_spend, real_spent_budget - logged_spend AS booking_gap,
       logged_spend > approved_budget AS over_approved
FROM campaign_headers h
LEFT JOIN budget_log USING (campaign_id)
GROUP BY campaign_id, h.estimated_budget, approved_budget, real_spent_budget
