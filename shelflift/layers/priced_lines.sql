-- Sale lines with their product's attributes and totals at list price; nulls for unknown products.
SELECT s.*, p.product_id IS NOT NULL AS is_known, p.category, p.brand, p.retail_price, p.cost AS retail_cost,
       s.number_of_items * p.retail_price AS total_price, s.number_of_items * p.cost AS total_cost
FROM dwd_sale s
LEFT JOIN dim_product p ON p.product_id = s.product_id
