-- uses: priced_lines
SELECT sale_date,
       CASE WHEN NOT is_known THEN 'bad_product'
            WHEN retail_price IS NULL OR retail_cost IS NULL THEN 'no_price'
            WHEN number_of_items IS NULL OR number_of_items = 0 THEN 'bad_quantity'
            WHEN purchase_type IS NULL OR purchase_type NOT IN ('instore', 'online') THEN 'bad_purchase_type'
            WHEN s.store_id IS NULL THEN 'bad_store'
            WHEN l.customer_id IS NOT NULL AND c.customer_id IS NULL THEN 'unknown_customer'
            ELSE 'ok' END AS verdict,
       count(*) AS lines, coalesce(sum(number_of_items), 0)::BIGINT AS number_of_items
FROM priced_lines l
LEFT JOIN dim_store s ON s.store_id = l.store_id
LEFT JOIN dim_customer c ON c.customer_id = l.customer_id
GROUP BY ALL
