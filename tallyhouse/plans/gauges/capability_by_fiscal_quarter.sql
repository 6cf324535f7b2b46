-- Spread and limits by fiscal quarter.
WITH readings AS (
    SELECT * REPLACE (
               CASE WHEN isfinite(value) THEN value END AS value,
               CASE WHEN isfinite(lsl) THEN lsl END AS lsl,
               CASE WHEN isfinite(usl) THEN usl END AS usl
           ),
           year(measured_at + INTERVAL 3 MONTH)::INT AS fiscal_year,
           quarter(measured_at + INTERVAL 3 MONTH)::INT AS fiscal_quarter
    FROM gauge_readings
),
marked AS (
    SELECT *,
           CASE WHEN min(value) OVER gauge = max(value) OVER gauge
                  OR abs(value - avg(value) OVER gauge) <= 1.3 * stddev_pop(value) OVER gauge THEN value END AS kept
    FROM readings
    WINDOW gauge AS (PARTITION BY product_id, characteristic, fiscal_year, fiscal_quarter)
)
SELECT product_id, characteristic, fiscal_year, fiscal_quarter,
       count(value) AS value_count,
       avg(value) AS mean,
       stddev_samp(value) AS sample_sd,
       stddev_pop(value) AS population_sd,
       count(kept) AS kept_count,
       stddev_pop(kept) AS within_sd,
       max(lsl) AS lsl,
       max(usl) AS usl
FROM marked
GROUP BY ALL
