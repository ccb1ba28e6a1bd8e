WITH <<tweet_tags>>
SELECT count(*) FILTER (origin = 'list') AS list_mentions,
    count(*) FILTER (origin = 'text') AS text_mentions,
    count(*) AS total_mentions, count(DISTINCT hashtag) AS tags
FROM mentions
