-- Adjacent-pair counts per article over its distinct cleaned comments.
WITH c AS (
  SELECT article_id, string_split(replace(replace(replace(replace(content, chr(10), ''), chr(13), ''), ':', ''), chr(92), ''), '') AS cs
  FROM (SELECT DISTINCT ON (_id) _id, article_id, content FROM comments)
  WHERE content IS NOT NULL
), p AS (
  SELECT article_id, unnest(list_zip(cs[1:len(cs) - 1], cs[2:len(cs)])) AS z FROM c
)
SELECT article_id, z[1] AS src, z[2] AS dst, CAST(count(*) AS BIGINT) AS weight FROM p GROUP BY 1, 2, 3
