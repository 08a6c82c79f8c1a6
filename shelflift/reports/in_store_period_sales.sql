-- Each product's in-store sums per report campaign. The own_ sums leave out other campaigns' rows.
-- uses: windowed_layer
SELECT report_campaign_id, product_id,
       sum(if(NOT is_post, COLUMNS('^total_(.*)'), NULL)) AS "before_\1",
       sum(if(is_post, COLUMNS('^total_(.*)'), NULL)) AS "post_\1",
       sum(if(is_post AND coalesce(campaign_id = report_campaign_id, true), COLUMNS('^total_(.*)'), NULL))
           AS "own_\1"
FROM windowed_layer
WHERE purchase_type = 'instore'
GROUP BY ALL
