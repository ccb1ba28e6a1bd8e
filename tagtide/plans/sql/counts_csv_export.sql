WITH <<tweet_tags>>
SELECT * FROM counts
