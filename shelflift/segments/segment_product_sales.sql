-- uses: campaign_windows, priced_lines, segmented_customers
WITH lines AS (
    SELECT s.*, w.campaign_id, if(s.sale_date < w.start_date, 'baseline', 'post') AS period,
           if(s.is_known AND s.sale_date BETWEEN w.start_date AND w.end_date, s.product_id, NULL) AS offered
    FROM priced_lines s
    JOIN campaign_windows w ON s.sale_date BETWEEN w.baseline_start AND w.post_end
    WHERE s.purchase_type = 'instore'
)
SELECT l.campaign_id, period, l.product_id, age_group, is_vip_membership, family_size, occupation,
       sum(number_of_items)::BIGINT AS number_of_items, sum(total_price) AS total_price,
       sum(total_cost) AS total_cost, sum(total_price * (1 - coalesce(discount, 0))) AS total_discount_price
FROM lines l
LEFT JOIN segmented_customers USING (customer_id)
LEFT JOIN dwd_campaign c ON c.product_id = l.offered AND l.sale_date BETWEEN c.start_date AND c.end_date
GROUP BY ALL
