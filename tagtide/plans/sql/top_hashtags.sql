WITH <<tweet_tags>>
SELECT hashtag, count FROM ranked WHERE position <= 50
