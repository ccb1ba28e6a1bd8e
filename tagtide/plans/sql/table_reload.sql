SELECT CAST(make_timestamp(epoch_us(date)) AS DATE) AS tweet_day, count(*) AS tweet_rows,
    count(DISTINCT id) AS ids, count(DISTINCT user_name) AS authors
FROM tweet_feed GROUP BY tweet_day
