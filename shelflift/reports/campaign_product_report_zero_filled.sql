-- uses: campaign_product_report
SELECT COLUMNS(lambda name: name NOT SIMILAR TO '.*(cost|revenue).*'),
       ifnull(COLUMNS('.*(?:cost|revenue).*') + 0, 0) AS "\0"
FROM campaign_product_report
