-- uses: budget_attribution_daily, ad_channel_daily
WITH candidate_days AS (
    SELECT unnest(generate_series(start_date, end_date + 7, INTERVAL 1 DAY))::DATE AS date,
           campaign_id, product_id, * EXCLUDE (campaign_id, product_id)
    FROM dwd_campaign
), plan_days AS (
    SELECT *, count(*) OVER (PARTITION BY date, campaign_id) AS count_product
    FROM candidate_days
    WHERE date <= end_date OR date - 7 >= start_date
), activities AS (
    SELECT p.date, p.campaign_id, p.product_id, b.agency_or_specialist, sum(COLUMNS('^cost_'))
    FROM plan_days p
    JOIN budget_attribution_daily b
      ON b.campaign_id = p.campaign_id AND b.product_id = p.product_id AND p.date - b.date BETWEEN 0 AND 7
    GROUP BY ALL
), channels AS (
    SELECT p.date, p.campaign_id, p.product_id, a.agency_or_specialist, a.ad_group,
           sum(COLUMNS('^cost_ad_')), sum(COLUMNS('^(impressions|clicks|conversions)_ad_'))::BIGINT
    FROM plan_days p
    JOIN ad_channel_daily a
      ON a.campaign_id = p.campaign_id AND a.product_id = p.product_id AND p.date - a.date BETWEEN 0 AND 7
    GROUP BY ALL
)
SELECT *
FROM plan_days
LEFT JOIN activities USING (date, campaign_id, product_id)
LEFT JOIN channels USING (date, campaign_id, product_id, agency_or_specialist)
