-- Final merged pair table with the first and last UTC load day per pair.
WITH c AS (
  SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS day, string_split(replace(replace(replace(replace(content, chr(10), ''), chr(13), ''), ':', ''), chr(92), ''), '') AS cs
  FROM (SELECT DISTINCT ON (_id) _id, loaded_at, content FROM comments)
  WHERE content IS NOT NULL
), p AS (
  SELECT day, unnest(list_zip(cs[1:len(cs) - 1], cs[2:len(cs)])) AS z FROM c
)
SELECT z[1] AS src, z[2] AS dst, CAST(count(*) AS BIGINT) AS weight, min(day) AS first_day, max(day) AS last_day
FROM p GROUP BY 1, 2
