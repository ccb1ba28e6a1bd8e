WITH <<tweet_tags>>,
<<watched>>
SELECT topic, hashtag, coalesce(count, 0) AS count FROM watched LEFT JOIN counts USING (hashtag)
