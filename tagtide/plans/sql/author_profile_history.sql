WITH seen AS (
    SELECT user_name, date, user_location, user_description, user_verified
    FROM tweets WHERE user_name IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_name, date
        ORDER BY user_location DESC NULLS LAST, user_description DESC NULLS LAST,
            user_verified DESC NULLS LAST) = 1
),
changes AS (
    SELECT * FROM seen WINDOW by_date AS (PARTITION BY user_name ORDER BY date)
    QUALIFY row_number() OVER by_date = 1
        OR user_location IS DISTINCT FROM lag(user_location) OVER by_date
        OR user_description IS DISTINCT FROM lag(user_description) OVER by_date
        OR user_verified IS DISTINCT FROM lag(user_verified) OVER by_date
)
SELECT user_name, (row_number() OVER in_order)::INTEGER AS version, user_location,
    user_description, user_verified, date AS valid_from, lead(date) OVER in_order AS valid_to
FROM changes WINDOW in_order AS (PARTITION BY user_name ORDER BY date)
