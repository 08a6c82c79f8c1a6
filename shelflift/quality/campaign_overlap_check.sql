-- uses: campaign_windows
WITH periods AS (
    SELECT campaign_id, unnest(['baseline', 'campaign', 'after']) AS period,
           unnest([baseline_start, start_date, end_date + 1]) AS first_day,
           unnest([baseline_end, end_date, post_end]) AS last_day
    FROM campaign_windows
)
SELECT p.campaign_id, period, o.campaign_id AS other_campaign_id,
       least(last_day, o.end_date) - greatest(first_day, o.start_date) + 1 AS shared_days,
       greatest(first_day, o.start_date) AS first_shared_day,
       (SELECT count(*) FROM dwd_campaign mine JOIN dwd_campaign theirs USING (product_id)
        WHERE mine.campaign_id = p.campaign_id AND theirs.campaign_id = o.campaign_id) AS shared_products
FROM periods p
JOIN campaign_windows o ON o.start_date <= last_day AND o.end_date >= first_day AND o.campaign_id <> p.campaign_id
