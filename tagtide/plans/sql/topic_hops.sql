WITH RECURSIVE <<tweet_tags>>,
<<tag_links>>,
<<watched>>,
reached (hashtag, hops, topic) USING KEY (hashtag) AS (
    SELECT hashtag, 0, min(topic) FROM watched GROUP BY hashtag
    UNION ALL
    SELECT tag_b, min(hops) + 1, min(topic) FROM reached JOIN links ON tag_a = hashtag
    WHERE tag_b NOT IN (SELECT hashtag FROM recurring.reached) GROUP BY tag_b
)
SELECT hashtag, hops, topic FROM tag_rows LEFT JOIN reached USING (hashtag)
