-- The three bars of each capability plot.
WITH readings AS (
    SELECT * REPLACE (
               CASE WHEN isfinite(value) THEN value END AS value,
               CASE WHEN isfinite(lsl) THEN lsl END AS lsl,
               CASE WHEN isfinite(usl) THEN usl END AS usl
           )
    FROM gauge_readings
),
marked AS (
    SELECT *,
           CASE WHEN min(value) OVER gauge = max(value) OVER gauge
                  OR abs(value - avg(value) OVER gauge) <= 1.3 * stddev_pop(value) OVER gauge THEN value END AS kept
    FROM readings
    WINDOW gauge AS (PARTITION BY product_id, characteristic)
),
stats AS (
    SELECT product_id, characteristic, avg(value) AS mean, stddev_samp(value) AS overall, stddev_pop(kept) AS within_sd,
           max(lsl) AS lsl, max(usl) AS usl
    FROM marked
    GROUP BY ALL
)
SELECT product_id, characteristic,
       unnest(['Overall', 'Within', 'Specs']) AS interval_name,
       mean,
       unnest([mean - overall, mean - within_sd, lsl]) AS low,
       unnest([mean + overall, mean + within_sd, usl]) AS high
FROM stats
