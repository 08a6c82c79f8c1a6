-- uses: priced_lines
SELECT sale_date AS date, product_id, purchase_type, count(*) AS lines,
       sum(number_of_items)::BIGINT AS number_of_items, sum(total_price) AS total_price,
       sum(total_cost) AS total_cost
FROM priced_lines
GROUP BY ALL
