WITH RECURSIVE <<tweet_tags>>,
<<tag_links>>,
-- Only a tag without a lesser neighbour can be the least of its component.
reached (hashtag, seed) AS (
    SELECT hashtag, hashtag FROM tag_rows
    WHERE hashtag NOT IN (SELECT tag_b FROM links WHERE tag_a < tag_b)
    UNION
    SELECT tag_b, seed FROM reached JOIN links ON tag_a = hashtag WHERE seed < tag_b
)
SELECT hashtag, min(seed) AS component, count(*) OVER (PARTITION BY min(seed)) AS component_size
FROM reached GROUP BY hashtag
