WITH points AS (
    SELECT customer_id, ad_group, age / 10 AS x, family_size AS y, annual_salary_estimate / 20000 AS z
    FROM dim_customer
    WHERE x + y + z IS NOT NULL
), centroids AS (
    SELECT ad_group AS centroid_id, avg(x) AS cx, avg(y) AS cy, avg(z) AS cz
    FROM points
    WHERE ad_group IS NOT NULL
    GROUP BY ALL
), closest AS (
    SELECT customer_id, ad_group, centroid_id, sqrt((x - cx) ** 2 + (y - cy) ** 2 + (z - cz) ** 2) AS distance
    FROM points
    LEFT JOIN centroids ON true
    QUALIFY distance IS NULL OR distance <= min(distance) OVER (PARTITION BY customer_id) + 1e-9
)
SELECT DISTINCT ON (customer_id) * FROM closest ORDER BY customer_id, centroid_id
