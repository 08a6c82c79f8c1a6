-- The campaign summary counted in two ways: over 'every_row' of the detail, and with each 'product_once'.
-- uses: campaign_report_detail, campaign_headers
WITH ranked AS (
    SELECT * RENAME (campaign_cost AS campaign_product_cost),
           campaign_id IS NOT DISTINCT FROM report_campaign_id AS is_own,
           row_number() OVER (PARTITION BY report_campaign_id, product_id
                              ORDER BY is_own DESC, campaign_id NULLS FIRST) AS choice
    FROM campaign_report_detail
), counted AS (
    SELECT *, unnest(if(choice = 1, ['every_row', 'product_once'], ['every_row'])) AS counting FROM ranked
), scoped AS (
    SELECT *, unnest(['all', if(is_own, '0', NULL),
                      if(is_brand_halo_effect + is_category_halo_effect > 0, '1', NULL)]) AS is_halo_effect
    FROM counted
), figures AS (
    SELECT counting, is_halo_effect, report_campaign_id AS campaign_id, avg(discount) AS discount_avg,
           sum(COLUMNS('^cost_|_cost$|_revenue$'))
    FROM scoped
    GROUP BY counting, is_halo_effect, report_campaign_id
), expected_rows AS (
    SELECT DISTINCT counting, unnest(['0', '1', 'all']) AS is_halo_effect, campaign_id FROM counted WHERE is_own
)
SELECT *
FROM expected_rows
JOIN campaign_headers USING (campaign_id)
LEFT JOIN figures USING (counting, is_halo_effect, campaign_id)
