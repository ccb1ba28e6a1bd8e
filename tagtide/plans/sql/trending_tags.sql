WITH <<tweet_tags>>,
daily AS (SELECT tweet_day, hashtag, count(*) AS count FROM mentions GROUP BY ALL),
compared AS (
    SELECT today.tweet_day, today.hashtag, today.count, coalesce(sum(past.count), 0) AS week
    FROM daily today LEFT JOIN daily past
        ON past.hashtag = today.hashtag AND today.tweet_day - past.tweet_day BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT tweet_day, hashtag, count, week / 7 AS baseline, (count + 1) / (week / 7 + 1) AS score
FROM compared
WHERE count >= 10 AND 7 * count >= 3 * week AND tweet_day >= (SELECT min(tweet_day) + 7 FROM tagged)
