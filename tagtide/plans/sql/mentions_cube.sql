WITH <<tweet_tags>>,
cells AS (
    SELECT date_trunc('week', t.tweet_day)::DATE AS week_start, t.source, t.user_verified,
        row_no, hashtag
    FROM tagged t LEFT JOIN mentions USING (row_no)
)
SELECT grouping(week_start, source, user_verified)::INTEGER AS rolled_up,
    week_start, source, user_verified, count(DISTINCT row_no) AS tweet_rows,
    count(hashtag) AS mentions, count(DISTINCT hashtag) AS tags
FROM cells GROUP BY CUBE (week_start, source, user_verified) HAVING count(*) > 0
