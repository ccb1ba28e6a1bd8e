WITH <<fetches>>,
posts AS (SELECT * FROM latest_fetches WHERE is_retweet IS NOT TRUE),
<<tagged>>,
<<watched>>,
belonging AS (
    SELECT DISTINCT topic, id, retweets, favorites FROM row_tags JOIN watched USING (hashtag)
)
SELECT topic, count(id) AS posts, coalesce(sum(retweets), 0)::BIGINT AS retweets,
    coalesce(sum(favorites), 0)::BIGINT AS favorites
FROM (SELECT DISTINCT topic FROM watched) LEFT JOIN belonging USING (topic) GROUP BY topic
