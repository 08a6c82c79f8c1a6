"""Campaign reports: costs and revenue after a campaign starts, compared with a baseline period before it.

All campaigns are processed in one pass. ``report_campaign_id`` identifies the campaign whose reporting periods a
row belongs to, while ``campaign_id`` is the campaign, if any, that was active for the product. They differ when
campaigns follow each other closely or overlap.
"""
