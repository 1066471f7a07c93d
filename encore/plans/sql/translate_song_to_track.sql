WITH firsts AS (
    SELECT song_id, track_id FROM (
        SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY line_no, track_id) AS rn FROM song_tracks)
    WHERE rn = 1
)
SELECT s.song_id, f.track_id FROM (SELECT DISTINCT song_id FROM song_meta) s LEFT JOIN firsts f USING (song_id)
