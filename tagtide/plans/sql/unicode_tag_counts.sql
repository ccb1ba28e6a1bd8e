-- The text is cut at every '#'; a piece opens with a tag unless the piece before ends glued to it.
WITH pieces AS (
    SELECT parts, unnest(generate_series(2, len(parts))) AS place
    FROM (SELECT string_split(text, '#') AS parts FROM tweets)
),
runs AS (
    SELECT regexp_extract(parts[place], '^[\pL\pM\pN_]+') AS run
    FROM pieces WHERE NOT regexp_matches(parts[place - 1], '[\pL\pM\pN_&]\z')
)
SELECT lower(replace(run, 'İ', 'i')) AS hashtag, count(*) AS count,
    regexp_matches(hashtag, '[^[:ascii:]]') AS non_ascii
FROM runs WHERE length(run) > 1 AND regexp_matches(run, '\pL')
GROUP BY hashtag
