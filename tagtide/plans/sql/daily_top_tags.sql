WITH <<tweet_tags>>
SELECT tweet_day, hashtag,
    (row_number() OVER (PARTITION BY tweet_day ORDER BY count(*) DESC, hashtag))::INTEGER
        AS position,
    count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY tweet_day) AS share
FROM mentions WHERE tweet_day IS NOT NULL GROUP BY tweet_day, hashtag
QUALIFY position <= 10
