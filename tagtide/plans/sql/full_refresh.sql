WITH <<loaded_posts>>
SELECT hashtag, count::INTEGER AS count FROM ranked WHERE position <= 50
