-- uses: budget_attribution_daily, ad_channel_daily
WITH plan_days AS (
    SELECT unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS date,
           campaign_id, product_id, * EXCLUDE (campaign_id, product_id)
    FROM dwd_campaign
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY date, campaign_id) AS count_product FROM plan_days
)
SELECT *
FROM counted
LEFT JOIN budget_attribution_daily USING (date, campaign_id, product_id)
LEFT JOIN ad_channel_daily USING (date, campaign_id, product_id, agency_or_specialist)
