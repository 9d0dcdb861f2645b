-- The most frequent follower of each character in 70 % of the comments, tried on the rest.
WITH t AS (
  SELECT CAST('0x' || substring(md5('42:' || _id), 1, 8) AS BIGINT) / 4294967296.0 < 0.7 AS train,
         string_split(replace(replace(replace(replace(content, chr(10), ''), chr(13), ''), ':', ''), chr(92), ''), '') AS cs
  FROM (SELECT DISTINCT ON (_id) _id, content FROM comments) WHERE content IS NOT NULL
), p AS (
  SELECT train, unnest(list_zip(cs[1:len(cs) - 1], cs[2:])) AS z FROM t
), w AS (
  SELECT z[1] AS src, z[2] AS dst, count(*) FILTER (train) AS trained, count(*) FILTER (NOT train) AS tested FROM p GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY src ORDER BY trained DESC, dst) AS r,
         sum(trained) OVER (PARTITION BY src) AS all_trained, sum(tested) OVER (PARTITION BY src) AS all_tested
  FROM w
)
SELECT src, dst AS prediction, trained / all_trained AS probability, CAST(all_tested AS BIGINT) AS tested, tested AS correct
FROM ranked WHERE r = 1 AND trained > 0
