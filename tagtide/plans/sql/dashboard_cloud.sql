WITH <<tweet_tags>>
SELECT hashtag, count, count / max(count) OVER () AS weight FROM ranked WHERE position <= 50
