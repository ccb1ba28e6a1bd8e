WITH <<tweet_tags>>,
uses AS (
    SELECT DISTINCT hashtag, user_name, date_trunc('week', tweet_day)::DATE AS week
    FROM row_tags WHERE user_name IS NOT NULL AND date IS NOT NULL
),
leaders AS (
    SELECT hashtag FROM uses GROUP BY hashtag
    ORDER BY count(DISTINCT user_name) DESC, hashtag LIMIT 50
),
members AS (
    SELECT hashtag, user_name, min(week) AS cohort_week,
        count(*) OVER (PARTITION BY hashtag, min(week)) AS cohort_size
    FROM uses JOIN leaders USING (hashtag) GROUP BY hashtag, user_name
)
SELECT hashtag, cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later,
    count(*) AS authors, count(*) / cohort_size AS retention
FROM uses JOIN members USING (hashtag, user_name) GROUP BY hashtag, cohort_week, week, cohort_size
