WITH <<tweet_tags>>
SELECT hashtag, position::INTEGER AS position, count,
    floor(1000 * count / sum(count) OVER () + 0.5) / 10 AS pct
FROM ranked WHERE position <= 50
