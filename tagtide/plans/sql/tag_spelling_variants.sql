WITH <<tweet_tags>>,
considered AS (SELECT * FROM counts WHERE length(hashtag) >= 5)
SELECT rare.hashtag, rare.count, common.hashtag AS preferred, common.count AS preferred_count
FROM considered rare JOIN considered common
    ON common.count >= 10 * rare.count AND levenshtein(rare.hashtag, common.hashtag) = 1
QUALIFY row_number() OVER (PARTITION BY rare.hashtag ORDER BY common.count DESC, common.hashtag) = 1
