WITH {play_lines},
firsts AS (
    SELECT song_id, track_id FROM (
        SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY line_no, track_id) AS rn FROM song_tracks)
    WHERE rn = 1
)
SELECT r.user_id, r.item_id, f.track_id, r.rating FROM train_ratings r LEFT JOIN firsts f ON r.item_id = f.song_id
