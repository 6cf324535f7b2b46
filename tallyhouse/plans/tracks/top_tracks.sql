-- The 100 most streamed tracks.
SELECT (row_number() OVER (ORDER BY streams DESC NULLS LAST, track_id))::INT AS position,
       track_id, track_name, artist_name, streams
FROM tracks
QUALIFY position <= 100
