-- uses: offered_lines
SELECT sale_date, order_id, min(customer_id) AS customer_id, min(store_id) AS store_id, count(*) AS lines,
       count(DISTINCT product_id) AS products, coalesce(sum(number_of_items), 0)::BIGINT AS number_of_items,
       count(best_discount) AS campaign_lines, coalesce(sum(total_price), 0) AS total_price,
       coalesce(sum(total_price * (1 - coalesce(best_discount, 0))), 0) AS total_discount_price
FROM offered_lines
GROUP BY ALL
