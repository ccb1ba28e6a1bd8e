WITH <<fetches>>,
posts AS (
    SELECT date, text, hashtags, false AS is_new FROM tweets
    UNION ALL
    SELECT date, text, hashtags, true FROM first_fetches ANTI JOIN tweets USING (id)
),
<<tagged>>
SELECT tweet_day, hashtag, count(*) AS count,
    bool_or(bool_or(is_new)) OVER (PARTITION BY tweet_day) AS day_rewritten
FROM mentions WHERE tweet_day IS NOT NULL GROUP BY tweet_day, hashtag
