WITH <<tweet_tags>>,
versions AS (SELECT id, count(*) AS versions FROM (SELECT DISTINCT * FROM tweets) GROUP BY id)
SELECT id, count(*) AS tweet_rows, versions, sum(len(listed || written))::BIGINT AS mentions,
    (sum(len(listed || written)) - max(len(listed || written)))::BIGINT AS surplus_mentions
FROM tagged JOIN versions USING (id)
GROUP BY id, versions HAVING count(*) > 1
