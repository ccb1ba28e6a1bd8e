WITH <<tweet_tags>>
SELECT id, user_name, date, origin, ordinal::INTEGER AS ordinal, hashtag FROM mentions
