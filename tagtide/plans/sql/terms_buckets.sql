WITH buckets AS (
    SELECT hashtag, (row_number() OVER (ORDER BY sum(count) DESC, hashtag))::INTEGER AS position,
        sum(count)::BIGINT AS total, count(*) AS documents
    FROM earlier_counts GROUP BY hashtag
)
SELECT *, (SELECT coalesce(sum(total), 0)::BIGINT FROM buckets WHERE position > 20) AS other_total
FROM buckets WHERE position <= 20
