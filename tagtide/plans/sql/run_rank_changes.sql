WITH <<tweet_tags>>,
previous AS (
    SELECT hashtag, sum(count)::BIGINT AS old_count,
        row_number() OVER (ORDER BY sum(count) DESC, hashtag) AS old_position
    FROM earlier_counts WHERE timestamp = (SELECT max(timestamp) FROM earlier_counts)
    GROUP BY hashtag
)
SELECT hashtag, old_count, count AS new_count, old_position, position AS new_position,
    CASE WHEN old_position <= 50 AND position <= 50 THEN 'stayed' WHEN position <= 50 THEN 'entered'
        WHEN old_position <= 50 THEN 'left' ELSE 'outside' END AS top50
FROM previous FULL JOIN ranked USING (hashtag)
