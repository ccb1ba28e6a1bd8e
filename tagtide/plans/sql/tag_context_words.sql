WITH <<tweet_tags>>,
leaders AS (SELECT hashtag FROM row_tags GROUP BY hashtag ORDER BY count(*) DESC, hashtag LIMIT 50),
pieces AS (
    SELECT row_no,
        unnest(regexp_split_to_array(lower(replace(text, 'İ', 'i')), '[[:space:]]')) AS piece
    FROM tagged
),
row_words AS (
    SELECT DISTINCT row_no, unnest(regexp_extract_all(piece, '[a-z]{3,}')) AS word
    FROM pieces WHERE NOT regexp_matches(piece, '[#@&]|://')
),
word_rows AS (SELECT word, count(*) AS n FROM row_words GROUP BY word),
scored AS (
    SELECT hashtag, word, count(*) AS together, count(*) / n AS affinity
    FROM row_tags JOIN leaders USING (hashtag) JOIN row_words USING (row_no)
        JOIN word_rows USING (word)
    GROUP BY hashtag, word, n HAVING count(*) >= 5
)
SELECT hashtag, word,
    (row_number() OVER (PARTITION BY hashtag ORDER BY affinity DESC, together DESC, word))::INTEGER
        AS position,
    together, affinity
FROM scored QUALIFY position <= 10
