-- The musical keys of the 100 most streamed tracks that have one.
WITH best AS (
    SELECT musical_key
    FROM tracks
    WHERE musical_key IS NOT NULL
    QUALIFY row_number() OVER (ORDER BY streams DESC NULLS LAST, track_id) <= 100
)
SELECT musical_key, count(*) AS track_count, (row_number() OVER (ORDER BY count(*) DESC, musical_key))::INT AS position
FROM best
GROUP BY musical_key
