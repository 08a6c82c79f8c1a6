-- uses: campaign_cost_sale_product_daily, priced_lines
WITH days AS (
    SELECT date, ifnull(sum(total_discount_price), 0) AS discount_revenue, sum(total_price) AS revenue,
           (SELECT sum(s.total_price) FROM priced_lines s WHERE s.sale_date = layer.date) AS revenue_sale
    FROM campaign_cost_sale_product_daily layer
    GROUP BY date
)
SELECT *, coalesce(abs(revenue - revenue_sale) < 0.005, false) AS is_equal FROM days ORDER BY date
