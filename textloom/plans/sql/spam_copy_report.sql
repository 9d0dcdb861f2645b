-- How many comments of each user repeat the user's own text exactly.
WITH t AS (
  SELECT user_id, replace(replace(replace(replace(content, chr(10), ''), chr(13), ''), ':', ''), chr(92), '') AS text
  FROM (SELECT DISTINCT ON (_id) _id, user_id, content FROM comments) WHERE user_id IS NOT NULL
), g AS (
  SELECT user_id, text, count(*) AS n FROM t GROUP BY user_id, text
)
SELECT user_id, CAST(sum(n) AS BIGINT) AS comments,
       CAST(coalesce(sum(n) FILTER (n > 1 AND text IS NOT NULL), 0) AS BIGINT) AS copies,
       CAST(coalesce(sum((n - 1) * greatest(length(text) - 1, 0)) FILTER (text IS NOT NULL), 0) AS BIGINT) AS surplus_pairs
FROM g GROUP BY user_id
