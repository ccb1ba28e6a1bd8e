WITH <<tweet_tags>>
SELECT id, source, hashtags,
    CASE WHEN hashtags NOT LIKE '%]' THEN 'cut_off' WHEN hashtags LIKE '%"%' THEN 'double_quotes'
        WHEN regexp_matches(hashtags, '[^[:ascii:]]') THEN 'non_ascii'
        ELSE 'unusable_items' END AS cause
FROM tagged WHERE hashtags <> '[]' AND len(listed) = 0
