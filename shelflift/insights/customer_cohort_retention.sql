-- uses: offered_lines
WITH first_lines AS (
    SELECT * FROM offered_lines QUALIFY sale_date = min(sale_date) OVER (PARTITION BY customer_id)
), members AS (
    SELECT customer_id, date_trunc('month', sale_date)::DATE AS cohort_month, count(best_discount) > 0 AS won_by_offer,
           ifnull(min(account_created_date) < (SELECT min(sale_date) FROM dwd_sale), false) AS established
    FROM first_lines
    LEFT JOIN dim_customer USING (customer_id)
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, cohort_month
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month, established, won_by_offer) AS cohort_size FROM members
)
SELECT cohort_month, established, won_by_offer, date_diff('month', cohort_month, sale_date) AS months_since,
       count(DISTINCT customer_id) AS active_customers, coalesce(sum(total_price), 0) AS total_price,
       active_customers / any_value(cohort_size) AS retention
FROM sized
JOIN offered_lines USING (customer_id)
GROUP BY cohort_month, established, won_by_offer, months_since
