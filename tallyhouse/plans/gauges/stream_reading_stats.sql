-- Mean, spread and limits with each reading counted once.
WITH readings AS (
    SELECT * REPLACE (
               CASE WHEN isfinite(value) THEN value END AS value,
               CASE WHEN isfinite(lsl) THEN lsl END AS lsl,
               CASE WHEN isfinite(usl) THEN usl END AS usl
           )
    FROM (SELECT DISTINCT ON (reading_id) * FROM gauge_readings)
)
SELECT product_id, characteristic,
       count(*) AS reading_count,
       count(value) AS value_count,
       avg(value) AS mean,
       stddev_samp(value) AS sample_sd,
       max(lsl) AS lsl,
       max(usl) AS usl
FROM readings
GROUP BY ALL
