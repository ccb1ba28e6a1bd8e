SELECT r.id AS retweet_id, o.id AS original_id,
    min(epoch_us(r.date) - epoch_us(o.date)) // 1000000 AS delay_seconds
FROM tweet_feed r JOIN tweet_feed o ON r.text = 'RT @' || o.user_name || ': ' || o.text
WHERE r.is_retweet AND NOT o.is_retweet AND r.id IS NOT NULL AND o.id IS NOT NULL
    AND epoch_us(r.date) - epoch_us(o.date) BETWEEN 0 AND 86400000000
GROUP BY r.id, o.id
