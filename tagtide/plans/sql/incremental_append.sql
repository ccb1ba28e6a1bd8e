WITH <<fetches>>
SELECT *, false AS appended FROM tweets
UNION ALL
SELECT * EXCLUDE (delivery_id, fetched_at), true FROM first_fetches ANTI JOIN tweets USING (id)
