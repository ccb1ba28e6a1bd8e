first_fetches AS (
    SELECT * FROM tweet_feed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, delivery_id) = 1
),
latest_fetches AS (
    SELECT * FROM tweet_feed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, delivery_id DESC) = 1
)
