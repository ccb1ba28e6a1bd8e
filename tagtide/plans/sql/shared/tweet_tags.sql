posts AS (SELECT * FROM tweets),
<<tagged>>
