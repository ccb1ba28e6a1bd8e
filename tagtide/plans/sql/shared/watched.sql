watched AS (
    SELECT DISTINCT topic, lower(replace(tag, 'İ', 'i')) AS hashtag FROM tracked_tags
)
