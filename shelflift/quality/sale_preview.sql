SELECT row_number() OVER (ORDER BY sale_date, order_id, product_id, customer_id, store_id, number_of_items,
                                   purchase_type, loaded_at) AS position, *
FROM dwd_sale
QUALIFY position <= 5
