-- uses: phased_lines
WITH amounts AS (
    SELECT campaign_id, phase, is_planned, total_price::DECIMAL(18, 2) AS amount FROM phased_lines
), revenues AS (
    SELECT campaign_id, estimated_sales_increase AS forecast_increase,
           coalesce(sum(amount) FILTER (is_planned AND phase = 'baseline'), 0)::DOUBLE AS planned_before,
           coalesce(sum(amount) FILTER (is_planned AND phase = 'campaign'), 0)::DOUBLE AS planned_during,
           coalesce(sum(amount) FILTER (NOT is_planned AND phase = 'baseline'), 0)::DOUBLE AS others_before,
           coalesce(sum(amount) FILTER (NOT is_planned AND phase = 'campaign'), 0)::DOUBLE AS others_during
    FROM (SELECT DISTINCT campaign_id, estimated_sales_increase FROM dwd_campaign)
    LEFT JOIN amounts USING (campaign_id)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN least(planned_before, others_before, others_during) > 0
            THEN 100 * (planned_during * others_before / planned_before / others_during - 1) END AS real_increase,
       forecast_increase - real_increase AS forecast_error
FROM revenues
