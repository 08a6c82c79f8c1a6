-- uses: stock_with_replenishment, campaign_windows
WITH outlets AS (
    SELECT campaign_id, start_date, end_date, unnest((SELECT list(store_id) FROM dim_store)) AS store_id
    FROM campaign_windows
), product_days AS (
    SELECT campaign_id, store_id, product_id, o.start_date, ifnull(retail_price, 0) * (1 - ifnull(discount, 0)) AS price,
           unnest(generate_series(o.start_date, o.end_date, INTERVAL 1 DAY))::DATE AS day
    FROM outlets o
    JOIN dwd_campaign USING (campaign_id)
    JOIN dim_product USING (product_id)
), stocked AS (
    SELECT d.*, coalesce(l.carried_stock, greatest(s.stock_quantity, 0)) AS idle,
           if(l.date = day, l.opening_stock, idle) AS morning, if(l.date = day, l.stock_quantity, idle) AS evening,
           if(l.date = day, l.items_sold, 0) AS sold, if(l.date = day, l.shortfall, 0) AS missed
    FROM product_days d
    ASOF LEFT JOIN stock_with_replenishment l ON l.store_id = d.store_id AND l.product_id = d.product_id AND day >= l.date
    LEFT JOIN stock_opening s ON s.store_id = d.store_id AND s.product_id = d.product_id
)
SELECT campaign_id, store_id, count(DISTINCT product_id) AS products,
       count(*) FILTER (day = stocked.start_date AND morning = 0) AS empty_at_start,
       count(*) FILTER (evening = 0) AS sold_out_days, ifnull(sum(sold), 0)::BIGINT AS items_sold,
       ifnull(sum(missed), 0)::BIGINT AS shortfall, ifnull(sum(missed * price), 0) AS shortfall_value
FROM outlets
LEFT JOIN stocked USING (campaign_id, store_id)
GROUP BY campaign_id, store_id
