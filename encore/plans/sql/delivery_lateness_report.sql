WITH d AS (
    SELECT file_name, arrived_at, count(*) AS n_rows,
           CAST(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS file_date
    FROM play_log GROUP BY file_name, arrived_at
)
SELECT file_name, arrived_at, file_date,
       CAST(row_number() OVER (PARTITION BY file_name ORDER BY arrived_at) AS INTEGER) AS delivery_no,
       CAST(floor((epoch_us(arrived_at) - (CAST(file_date - DATE '1970-01-01' AS BIGINT) + 1) * 86400000000) / 86400000000.0) AS INTEGER) AS delay_days,
       n_rows
FROM d
