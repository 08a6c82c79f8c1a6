-- All order values of each group whose quantiles are estimated, in ascending order.
-- uses: order_summary
SELECT date_trunc('month', sale_date)::DATE AS month,
       EXISTS (FROM dwd_campaign WHERE sale_date BETWEEN start_date AND end_date) AS campaign_day,
       list(round(total_price, 2) ORDER BY total_price) AS order_values
FROM order_summary
GROUP BY month, campaign_day
