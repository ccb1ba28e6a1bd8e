WITH <<tweet_tags>>,
sent AS (
    SELECT run, hashtag AS doc_id, count::INTEGER AS count,
        CASE run WHEN 1 THEN 201 WHEN 2 THEN if(regexp_matches(hashtag, '[0-9]'), 400, 200) END
            AS reply,
        if(run = 1 OR NOT regexp_matches(hashtag, '[0-9]'), count::INTEGER, NULL) AS stored_count
    FROM ranked, (VALUES (1), (2), (3)) runs(run)
    WHERE position <= 50
)
SELECT *, count(*) FILTER (reply < 300) OVER (PARTITION BY run) AS accepted,
    count(*) FILTER (reply IS NULL OR reply >= 300) OVER (PARTITION BY run) AS shortfall,
    if(run = 3, 'FAILED', 'SUCCESS') AS status
FROM sent
