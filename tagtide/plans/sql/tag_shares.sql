WITH <<tweet_tags>>
SELECT hashtag, count, position, floor(1000 * count / sum(count) OVER () + 0.5) / 10 AS pct,
    sum(count) OVER (ORDER BY position) / sum(count) OVER () AS running_share
FROM ranked
