-- uses: phased_lines
WITH marked AS (
    SELECT *, bool_or(is_planned) OVER (PARTITION BY campaign_id, sale_date, order_id) AS has_planned_product
    FROM phased_lines
)
SELECT campaign_id, phase, has_planned_product, count(DISTINCT (sale_date, order_id)) AS orders,
       coalesce(sum(total_price) FILTER (is_planned), 0) / orders AS mean_planned_value,
       coalesce(sum(total_price) FILTER (NOT is_planned), 0) / orders AS mean_other_value,
       orders / sum(orders) OVER (PARTITION BY campaign_id, phase) AS order_share
FROM marked
GROUP BY campaign_id, phase, has_planned_product
