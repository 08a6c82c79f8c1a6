-- The true counts that the reach estimates aim at.
-- uses: planned_lines
SELECT campaign_id, if(is_post, 'post', 'baseline') AS period, count(*) AS lines,
       count(DISTINCT customer_id) AS customers, count(DISTINCT (sale_date, order_id)) AS orders
FROM planned_lines
GROUP BY ALL
