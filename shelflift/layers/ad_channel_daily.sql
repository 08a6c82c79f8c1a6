WITH ads AS (
    SELECT date, campaign_id, product_id, ad_group, agency_or_specialist, ads_campaign_type AS ad_type,
           COLUMNS('^(cost|impressions|clicks|conversions)$') AS "figure_\1"
    FROM dwd_ads
), pivoted AS (
    SELECT date, campaign_id, product_id, ad_group, agency_or_specialist,
           sum(COLUMNS('figure_(.*)')) AS "\1_ad_total",
           sum(if(ad_type = 'online-search', COLUMNS('figure_(.*)'), 0)) AS "\1_ad_search",
           sum(if(ad_type = 'online-displays', COLUMNS('figure_(.*)'), 0)) AS "\1_ad_display",
           sum(if(ad_type = 'online-event', COLUMNS('figure_(.*)'), 0)) AS "\1_ad_event",
           sum(if(ad_type = 'retargeting-ads', COLUMNS('figure_(.*)'), 0)) AS "\1_ad_retargeting",
           sum(if(ad_type = 'email-ads', COLUMNS('figure_(.*)'), 0)) AS "\1_ad_email"
    FROM ads
    GROUP BY ALL
)
SELECT date, campaign_id, product_id, ad_group, agency_or_specialist, COLUMNS('^cost_ad_'),
       COLUMNS('^impressions_ad_')::BIGINT, COLUMNS('^clicks_ad_')::BIGINT, COLUMNS('^conversions_ad_')::BIGINT
FROM pivoted
