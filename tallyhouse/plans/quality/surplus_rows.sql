-- The extra copies of repeated readings.
SELECT * FROM gauge_readings EXCEPT ALL SELECT DISTINCT * FROM gauge_readings
