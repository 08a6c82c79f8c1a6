-- One row per campaign with the columns that all its plan rows share.
SELECT campaign_id, min(COLUMNS('^campaign_(name|type)$|_date$|_budget$')), count(*) AS count_product
FROM dwd_campaign
GROUP BY ALL
