-- Customers with their age group.
SELECT *,
       CASE WHEN age <= 19 THEN '<19' WHEN age <= 29 THEN '20 - 29' WHEN age <= 39 THEN '30 - 39'
            WHEN age <= 59 THEN '40 - 59' WHEN age IS NOT NULL THEN '60+' END AS age_group
FROM dim_customer
