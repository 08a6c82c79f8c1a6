-- uses: priced_lines
SELECT sale_date, order_id, customer_id, store_id, product_id, number_of_items, purchase_type, category, brand,
       is_vip_membership, ad_group, city, province, total_price, total_cost
FROM priced_lines
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_store USING (store_id)
