-- Priced lines with the best discount in force: 0 if the covering campaigns name none, null without any.
-- uses: priced_lines
SELECT *, (SELECT coalesce(max(discount), 0) FROM dwd_campaign c
           WHERE c.product_id = s.product_id AND s.sale_date BETWEEN c.start_date AND c.end_date
           GROUP BY c.product_id) AS best_discount
FROM priced_lines s
