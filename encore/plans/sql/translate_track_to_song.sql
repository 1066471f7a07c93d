WITH firsts AS (
    SELECT track_id, song_id FROM (
        SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY line_no, song_id) AS rn FROM song_tracks)
    WHERE rn = 1
)
SELECT m.track_id, f.song_id FROM song_meta m LEFT JOIN firsts f ON m.track_id = f.track_id
