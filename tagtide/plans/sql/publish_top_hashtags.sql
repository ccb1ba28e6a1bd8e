WITH <<tweet_tags>>
SELECT hashtag AS doc_id, hashtag, count::INTEGER AS count,
    '{"hashtag":"' || hashtag || '","count":' || count || '}' AS document
FROM ranked WHERE position <= 50
