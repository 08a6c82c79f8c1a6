-- uses: planned_lines, campaign_windows
WITH buyers AS (
    SELECT campaign_id, customer_id, bool_and(is_post) AS only_after, bool_and(NOT is_post) AS only_before
    FROM planned_lines
    WHERE customer_id IS NOT NULL AND number_of_items > 0
    GROUP BY ALL
), described AS (
    SELECT *, NOT EXISTS (FROM dwd_sale s WHERE s.customer_id = b.customer_id AND s.sale_date < w.start_date) AS is_new
    FROM buyers b
    JOIN campaign_windows w USING (campaign_id)
    LEFT JOIN dim_customer USING (customer_id)
)
SELECT campaign_id, is_vip_membership, count(*) FILTER (only_after) AS won,
       count(*) FILTER (NOT only_after AND NOT only_before) AS kept, count(*) FILTER (only_before) AS lost,
       count(*) FILTER (only_after AND is_new) AS first_time
FROM described
GROUP BY ALL
