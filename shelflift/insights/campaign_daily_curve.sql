-- uses: planned_lines, campaign_windows
WITH days AS (
    SELECT *, unnest(generate_series(baseline_start, post_end, INTERVAL 1 DAY))::DATE AS sale_date
    FROM campaign_windows
), items AS (
    SELECT campaign_id, sale_date AS date, sale_date - start_date AS day_no, sale_date <= end_date AS in_campaign,
           coalesce(sum(number_of_items), 0)::BIGINT AS number_of_items
    FROM days
    LEFT JOIN planned_lines USING (campaign_id, sale_date)
    GROUP BY ALL
), compared AS (
    SELECT *, (SELECT avg(b.number_of_items) FROM items b
               WHERE b.campaign_id = p.campaign_id AND b.day_no < 0
                 AND isodow(b.date) = isodow(p.date)) AS expected_items
    FROM items p
    WHERE day_no >= 0
)
SELECT *, (sum(number_of_items) OVER so_far)::BIGINT AS running_items,
       sum(expected_items) OVER so_far AS running_expected
FROM compared
WINDOW so_far AS (PARTITION BY campaign_id ORDER BY date)
