WITH RECURSIVE <<tweet_tags>>,
adoptions AS (SELECT hashtag, user_name, min(date) AS date FROM row_tags GROUP BY ALL),
parents AS (
    SELECT use.hashtag, use.user_name AS child, min(source.user_name) AS parent
    FROM row_tags use JOIN adoptions own USING (hashtag, user_name, date)
    JOIN adoptions source ON source.hashtag = use.hashtag AND source.date < use.date
        AND source.user_name = nullif(regexp_extract(use.text, '^RT @([A-Za-z0-9_]+):', 1), '')
    GROUP BY ALL
),
descendants AS (
    SELECT hashtag, parent AS root, child, 1 AS depth FROM parents p
    WHERE NOT EXISTS (FROM parents above WHERE above.hashtag = p.hashtag AND above.child = p.parent)
    UNION ALL
    SELECT d.hashtag, root, p.child, depth + 1
    FROM descendants d JOIN parents p ON p.hashtag = d.hashtag AND p.parent = d.child
)
SELECT d.hashtag, root, date AS started_at, count(*) AS adopters, max(depth) AS depth
FROM descendants d JOIN adoptions a ON a.hashtag = d.hashtag AND a.user_name = root
GROUP BY ALL
