SELECT budget_id, date, campaign_id, activity, spent, estimated_budget,
       unnest(CASE WHEN len(product_id_list) > 0 THEN product_id_list ELSE [NULL] END) AS product_id,
       product_list_len, agency_or_specialist
FROM budget_log
