WITH spans AS (
    SELECT campaign_id, min(start_date) AS start_date, min(end_date) AS end_date FROM dwd_campaign GROUP BY ALL
)
SELECT *, end_date - start_date + 1 AS campaign_length,
       start_date - (campaign_length + 7)::INTEGER AS baseline_start, start_date - 1 AS baseline_end,
       start_date AS post_start, end_date + 6 AS post_end
FROM spans
