WITH <<fetches>>
SELECT *, 'kept' AS action FROM tweets ANTI JOIN latest_fetches USING (id)
UNION ALL
SELECT * EXCLUDE (delivery_id, fetched_at),
    if(EXISTS (FROM tweets WHERE tweets.id = latest_fetches.id), 'updated', 'inserted')
FROM latest_fetches
