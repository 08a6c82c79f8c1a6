-- uses: campaign_summaries
SELECT * EXCLUDE (counting) FROM campaign_summaries WHERE counting = 'every_row'
