WITH <<tweet_tags>>,
placed AS (
    SELECT trim(lower(replace(user_location, 'İ', 'i')), ' ') AS location, hashtag,
        count(DISTINCT user_name) AS authors
    FROM row_tags WHERE user_name IS NOT NULL GROUP BY ALL
)
SELECT location, hashtag,
    (row_number() OVER (PARTITION BY location ORDER BY authors DESC, hashtag))::INTEGER AS position,
    authors
FROM placed WHERE location <> '' QUALIFY position <= 3
