WITH cells AS (
    FROM (
        SELECT CAST(make_timestamp(epoch_us(date)) AS DATE) AS tweet_day, COLUMNS(*)::VARCHAR
        FROM tweets
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (tweet_day))))
)
SELECT tweet_day, column_name, count(*) AS tweet_rows, count(*) - count(cell) AS nulls,
    count(DISTINCT cell) AS distinct_values,
    CASE WHEN column_name IN
        ('id', 'user_name', 'user_location', 'user_description', 'text', 'hashtags', 'source')
        THEN max(length(cell))::INTEGER END AS max_length
FROM cells GROUP BY tweet_day, column_name
