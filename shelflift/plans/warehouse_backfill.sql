-- uses: layer_rows, history_days
SELECT table_name, date, count(*) AS row_cnt, count(DISTINCT product_id) AS product_cnt
FROM layer_rows
JOIN history_days USING (date)
GROUP BY ALL
