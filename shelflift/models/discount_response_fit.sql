-- uses: offered_lines
WITH observed AS (
    SELECT category, ln(number_of_items) AS y, coalesce(best_discount, 0) AS x
    FROM offered_lines
    WHERE is_known AND number_of_items > 0
)
SELECT category, count(*) AS observations, count(*) FILTER (x > 0) AS discounted,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope, exp(0.1 * slope) AS factor_at_ten_percent
FROM observed
GROUP BY category
