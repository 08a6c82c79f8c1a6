-- uses: budget_list_split
WITH agencies AS (
    SELECT date, campaign_id, product_id, list(agency_or_specialist) AS names FROM budget_list_split GROUP BY ALL
)
SELECT campaign_id,
       CASE WHEN start_date IS NULL THEN 'unplanned'
            WHEN date NOT BETWEEN start_date AND end_date THEN 'outside_dates'
            WHEN agency_or_specialist IS NULL THEN 'no_agency'
            WHEN names IS NULL THEN 'no_budget_line'
            WHEN NOT list_contains(names, agency_or_specialist) THEN 'other_agency'
            ELSE 'attributed' END AS outcome,
       count(*) AS ad_rows, coalesce(sum(cost), 0) AS cost, coalesce(sum(clicks), 0)::BIGINT AS clicks
FROM dwd_ads
LEFT JOIN dwd_campaign USING (campaign_id, product_id)
LEFT JOIN agencies USING (date, campaign_id, product_id)
GROUP BY ALL
