-- Every adjacent code-point pair of every cleaned distinct comment.
WITH c AS (
  SELECT _id, string_split(replace(replace(replace(replace(content, chr(10), ''), chr(13), ''), ':', ''), chr(92), ''), '') AS cs
  FROM (SELECT DISTINCT ON (_id) _id, content FROM comments)
  WHERE content IS NOT NULL
), z AS (
  SELECT _id, unnest(list_zip(range(0, len(cs) - 1), cs[1:len(cs) - 1], cs[2:len(cs)])) AS z FROM c
)
SELECT _id, CAST(z[1] AS INTEGER) AS pos, z[2] AS src, z[3] AS dst FROM z
