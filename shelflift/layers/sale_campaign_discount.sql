-- uses: priced_lines
SELECT s.sale_date, s.order_id, s.customer_id, s.store_id, s.product_id, s.number_of_items, s.purchase_type,
       c.campaign_id, c.discount, s.total_price,
       s.total_price * (1 - coalesce(c.discount, 0)) AS total_discount_price
FROM priced_lines s
LEFT JOIN dwd_campaign c ON c.product_id = s.product_id AND s.sale_date BETWEEN c.start_date AND c.end_date
