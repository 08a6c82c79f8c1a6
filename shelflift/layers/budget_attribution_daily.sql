WITH lines AS (
    SELECT date, campaign_id, agency_or_specialist, unnest(product_id_list) AS product_id, product_list_len,
           CASE activity WHEN 'In-store Setup' THEN spent ELSE 0 END AS cost_in_store,
           CASE activity WHEN 'Flyer Launch' THEN spent ELSE 0 END AS cost_flyer,
           CASE activity WHEN 'Local Community Events' THEN spent ELSE 0 END AS cost_community,
           CASE activity WHEN 'Loyalty Program' THEN spent ELSE 0 END AS cost_loyalty,
           CASE activity WHEN 'Digital Push' THEN spent ELSE 0 END AS cost_push
    FROM budget_log
)
SELECT date, campaign_id, agency_or_specialist, product_id,
       sum(COLUMNS('^cost_.*'))::DOUBLE / nullif(avg(product_list_len), 0) AS "\0"
FROM lines
WHERE product_id IS NOT NULL
GROUP BY ALL
