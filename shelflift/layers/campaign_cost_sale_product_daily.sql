-- uses: history_days, campaign_cost_product_daily
WITH product_days AS (
    SELECT *, unnest((SELECT list(date) FROM history_days)) AS date FROM dim_product
), quantities AS (
    SELECT sale_date AS date, product_id, purchase_type, sum(number_of_items)::BIGINT AS items
    FROM dwd_sale
    GROUP BY ALL
), costs AS (
    SELECT COLUMNS(lambda name: name NOT SIMILAR TO '.*_ad_.*|cost_.*|ad_group|agency_or_specialist'),
           sum(COLUMNS('^cost_|_ad_'))::DOUBLE
    FROM campaign_cost_product_daily
    GROUP BY ALL
), combined AS (
    SELECT p.date, p.product_id, q.purchase_type, p.product_name, p.category, p.brand,
           coalesce(q.items, 0) AS number_of_items, p.retail_price, p.cost AS retail_cost,
           coalesce(q.items * p.retail_price, 0) AS total_price, coalesce(q.items * p.cost, 0) AS total_cost,
           c.* EXCLUDE (date, product_id)
    FROM product_days p
    LEFT JOIN quantities q ON q.date = p.date AND q.product_id = p.product_id
    LEFT JOIN costs c ON c.date = p.date AND c.product_id = p.product_id
)
SELECT *, COLUMNS('^(retail|total)_price$') * (1 - discount) AS "\1_discount_price"
FROM combined
