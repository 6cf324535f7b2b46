-- The readings within 1.3 standard deviations of their group's mean.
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
)
SELECT reading_id, product_id, characteristic, measured_at, value FROM marked WHERE kept IS NOT NULL
