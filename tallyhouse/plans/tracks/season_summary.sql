-- Streams and tracks by season of release.
SELECT CASE WHEN release_month BETWEEN 1 AND 12 THEN ['Winter', 'Spring', 'Summer', 'Fall'][release_month % 12 // 3 + 1]
            ELSE 'Fall' END AS season,
       avg(streams) AS avg_streams,
       count(track_name) AS track_count
FROM tracks
GROUP BY ALL
