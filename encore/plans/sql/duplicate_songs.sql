WITH RECURSIVE named AS (
    SELECT DISTINCT song_id, artist_id,
           lower(trim(regexp_replace(title, '[ \t\n\x0B\f\r]+', ' ', 'g'))) AS name
    FROM song_meta
),
links AS (
    SELECT DISTINCT a.song_id AS a, b.song_id AS b
    FROM named a JOIN named b ON a.artist_id = b.artist_id AND a.name = b.name AND a.song_id <> b.song_id
    WHERE a.name <> ''
),
reached AS (
    SELECT a AS song_id, b AS other FROM links
    UNION
    SELECT r.song_id, l.b FROM reached r JOIN links l ON r.other = l.a
),
mains AS (SELECT song_id, least(song_id, min(other)) AS main_song_id FROM reached GROUP BY song_id)
SELECT song_id, main_song_id, count(*) OVER (PARTITION BY main_song_id) AS n_songs
FROM mains
