WITH <<tweet_tags>>,
<<watched>>,
weekly AS (
    SELECT date_trunc('week', tweet_day)::DATE AS week_start, topic,
        count(DISTINCT row_no) AS tweet_rows, count(DISTINCT user_name) AS authors
    FROM row_tags JOIN watched USING (hashtag) WHERE date IS NOT NULL GROUP BY ALL
)
SELECT *, tweet_rows / sum(tweet_rows) OVER (PARTITION BY week_start) AS share FROM weekly
