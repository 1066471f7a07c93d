WITH {play_lines},
keys AS (
    SELECT 'user' AS kind, user_id AS id FROM good_lines WHERE split = 'train'
    UNION SELECT 'item', item_id FROM good_lines WHERE split = 'train'
),
f AS (
    SELECT kind, id, ('0x' || substr(md5(id), 1, 7))::INTEGER AS k FROM keys
),
v AS (
    SELECT kind, id, [((k >> 0) & 127) / 127.0 - 0.5, ((k >> 7) & 127) / 127.0 - 0.5,
                      ((k >> 14) & 127) / 127.0 - 0.5, ((k >> 21) & 127) / 127.0 - 0.5] AS x
    FROM f
)
SELECT t.user_id, t.item_id, list_dot_product(CAST(u.x AS DOUBLE[]), CAST(i.x AS DOUBLE[])) AS prediction
FROM good_lines t
JOIN v u ON u.kind = 'user' AND u.id = t.user_id
JOIN v i ON i.kind = 'item' AND i.id = t.item_id
WHERE t.split = 'test'
