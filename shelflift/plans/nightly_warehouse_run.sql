-- uses: layer_rows
WITH layers AS (
    SELECT unnest(['sale_customer_product_daily', 'campaign_cost_product_daily',
                   'campaign_cost_sale_product_daily']) AS table_name, DATE '2025-03-20' AS date
)
SELECT table_name, date, strftime(date, '%Y%m%d') AS partition_id, count(r.date) AS row_cnt,
       coalesce(sum(amount), 0) AS amount
FROM layers
LEFT JOIN layer_rows r USING (table_name, date)
GROUP BY ALL
