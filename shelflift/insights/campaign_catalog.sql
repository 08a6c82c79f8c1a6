WITH planned AS (
    SELECT * FROM dwd_campaign LEFT JOIN dim_product USING (product_id)
), leaders AS (
    SELECT campaign_id, brand AS leading_brand
    FROM planned
    WHERE brand IS NOT NULL
    GROUP BY campaign_id, brand
    QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY count(*) DESC, brand) = 1
)
SELECT campaign_id, count(DISTINCT product_id) AS count_product, count(DISTINCT brand) AS count_brand,
       count(DISTINCT category) AS count_category, avg(discount) AS discount_avg, leading_brand,
       concat_ws(' ', min(campaign_type), upper(leading_brand[1]) || lower(leading_brand[2:])) AS campaign_label
FROM planned
LEFT JOIN leaders USING (campaign_id)
GROUP BY campaign_id, leading_brand
