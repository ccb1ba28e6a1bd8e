WITH <<tweet_tags>>
SELECT hashtag, count, position::INTEGER AS position FROM ranked WHERE position <= 20
