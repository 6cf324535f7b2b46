-- Each track's age on 2025-01-15 and its streams per day.
SELECT track_id, track_name, artist_name, release_date, streams,
       (DATE '2025-01-15' - release_date)::INT AS days_since_release,
       streams::DOUBLE / if(days_since_release = 0, 1, days_since_release) AS average_streams_per_day
FROM tracks
