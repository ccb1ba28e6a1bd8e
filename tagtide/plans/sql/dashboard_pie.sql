WITH <<tweet_tags>>
SELECT hashtag, count, count / sum(count) OVER () AS share FROM ranked WHERE position <= 50
