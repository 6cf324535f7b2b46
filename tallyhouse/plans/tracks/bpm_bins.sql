-- Streams per song in tempo bins 20 beats wide.
SELECT bin_start,
       bin_start + 19 AS bin_end,
       bin_start || '-' || bin_end AS bin_label,
       count(track_name) AS song_count,
       sum(streams)::BIGINT AS total_streams,
       total_streams / nullif(song_count, 0) AS streams_per_song,
       (row_number() OVER (ORDER BY bin_start NULLS FIRST))::INT AS position
FROM (SELECT *, bpm - (bpm % 20 + 20) % 20 AS bin_start FROM tracks)
GROUP BY bin_start
