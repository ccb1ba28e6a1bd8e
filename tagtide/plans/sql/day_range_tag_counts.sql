WITH <<tweet_tags>>
SELECT hashtag, count(*) AS count, count(DISTINCT tweet_day)::INTEGER AS days
FROM mentions WHERE tweet_day BETWEEN DATE '2021-03-01' AND DATE '2021-03-07'
GROUP BY hashtag
