WITH plans AS (
    SELECT campaign_id, list(product_id) AS planned FROM dwd_campaign GROUP BY ALL
), entries AS (
    SELECT *, coalesce(len(product_id_list), 0) AS length,
           [product FOR product IN product_id_list IF product IS NOT NULL] AS products
    FROM budget_log
    LEFT JOIN plans USING (campaign_id)
)
SELECT campaign_id, agency_or_specialist, count(*) AS entries, count(*) FILTER (length = 0) AS empty_lists,
       count(*) FILTER (product_list_len IS DISTINCT FROM length) AS wrong_lengths,
       count(*) FILTER (list_unique(products) < len(products)) AS lists_with_repeats,
       coalesce(sum(len([p FOR p IN products IF NOT list_contains(coalesce(planned, []), p)])), 0)::BIGINT
           AS unplanned_elements,
       max(length) AS longest_list
FROM entries
GROUP BY campaign_id, agency_or_specialist
