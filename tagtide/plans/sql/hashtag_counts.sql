WITH <<tweet_tags>>
SELECT *, TIMESTAMP '2021-04-12 06:00:00' AS timestamp FROM counts
