WITH firsts AS (
    SELECT track_id, song_id AS first_song_id FROM (
        SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY line_no, song_id) AS rn FROM song_tracks)
    WHERE rn = 1
),
c AS (
    SELECT track_id, count(DISTINCT song_id) AS n_songs, list_sort(list(DISTINCT song_id)) AS song_ids
    FROM song_tracks GROUP BY track_id HAVING count(DISTINCT song_id) >= 2
)
SELECT c.track_id, c.n_songs, c.song_ids, f.first_song_id FROM c JOIN firsts f USING (track_id)
