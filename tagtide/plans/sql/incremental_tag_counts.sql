WITH <<fetches>>,
posts AS (
    SELECT date, text, hashtags,
        if(EXISTS (FROM latest_fetches f WHERE f.id = tweets.id), 'replaced', 'kept') AS fate
    FROM tweets
    UNION ALL
    SELECT date, text, hashtags, 'added' FROM latest_fetches
),
<<tagged>>
SELECT hashtag, count(*) FILTER (fate <> 'added') AS old_count,
    count(*) FILTER (fate = 'replaced') AS removed, count(*) FILTER (fate = 'added') AS added,
    count(*) FILTER (fate <> 'replaced') AS count
FROM mentions GROUP BY hashtag
