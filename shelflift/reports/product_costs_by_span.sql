-- Product costs and halo flags over two spans: a campaign's own days ('running') and its post period.
-- uses: windowed_layer
WITH counted_once AS (
    SELECT DISTINCT ON (report_campaign_id, date, product_id, campaign_id) * FROM windowed_layer WHERE is_post
), spanned AS (
    SELECT unnest(if(is_running, ['running', 'post'], ['post'])) AS span, * FROM counted_once
), costs AS (
    SELECT span, report_campaign_id, product_id, campaign_id,
           any_value(COLUMNS('^(product_name|brand|category|discount|estimated_sales_increase)$')),
           sum(COLUMNS('^cost_(in_store|flyer|community|loyalty|push|ad_total)$'))
    FROM spanned
    GROUP BY ALL
)
SELECT span, report_campaign_id, product_id, product_name,
       brand, (brand IS NOT NULL AND count(campaign_id) OVER same_brand > 0)::BIGINT AS is_brand_halo_effect,
       category,
       (category IS NOT NULL AND count(campaign_id) OVER same_category > 0)::BIGINT AS is_category_halo_effect,
       (campaign_id IS NOT NULL)::BIGINT AS is_included_in_campaign,
       campaign_id, discount, estimated_sales_increase, COLUMNS('^cost_')
FROM costs
WINDOW same_brand AS (PARTITION BY span, report_campaign_id, brand),
       same_category AS (PARTITION BY span, report_campaign_id, category)
