WITH <<tweet_tags>>,
bundled AS (
    SELECT DISTINCT user_name, date, array_to_string(list_sort(tags), ',') AS bundle
    FROM tagged WHERE len(tags) >= 3 AND is_retweet IS NOT TRUE
)
SELECT a.user_name AS author_a, b.user_name AS author_b, count(DISTINCT a.bundle) AS tag_sets,
    min(least(a.date, b.date)) AS first_at, max(greatest(a.date, b.date)) AS last_at
FROM bundled a JOIN bundled b ON a.bundle = b.bundle AND a.user_name < b.user_name
    AND abs(epoch_us(a.date) - epoch_us(b.date)) <= 60000000
GROUP BY author_a, author_b HAVING tag_sets >= 2
