-- Whether test comments read like texts that accounts post repeatedly.
WITH t AS (
  SELECT _id, user_id, replace(replace(replace(replace(content, chr(10), ''), chr(13), ''), ':', ''), chr(92), '') AS text
  FROM (SELECT DISTINCT ON (_id) _id, user_id, content FROM comments) WHERE content IS NOT NULL
), l AS (
  SELECT _id, string_split(text, '') AS cs,
         CASE WHEN user_id IS NOT NULL AND length(text) >= 10 AND count(*) OVER (PARTITION BY user_id, text) > 1 THEN 0 ELSE 1 END AS label,
         CAST('0x' || substr(md5('42:' || _id), 1, 8) AS BIGINT) / 4294967296.0 < 0.7 AS train
  FROM t
), p AS (
  SELECT _id, label, train, unnest(list_transform(list_zip(cs[1:len(cs) - 1], cs[2:]), lambda z: z[1] || z[2])) AS pair FROM l
), c AS (
  SELECT pair, count(*) FILTER (label = 0) AS n0, count(*) FILTER (label = 1) AS n1 FROM p WHERE train GROUP BY pair
), s AS (
  SELECT coalesce(sum(n0), 0) + count(*) AS s0, coalesce(sum(n1), 0) + count(*) AS s1 FROM c
), odds AS (
  SELECT _id, sum(ln(((n0 + 1) / s0) / ((n1 + 1) / s1))) AS told FROM p JOIN c USING (pair), s WHERE NOT train GROUP BY _id
), prior AS (
  SELECT ln((count(*) FILTER (label = 0) + 1) / (count(*) FILTER (label = 1) + 1)) AS prior FROM l WHERE train
), scored AS (
  SELECT _id, label, prior + coalesce(told, 0) AS log_odds FROM l LEFT JOIN odds USING (_id), prior WHERE NOT train
)
SELECT _id, label, log_odds, CASE WHEN log_odds >= 0 THEN 0 ELSE 1 END AS prediction FROM scored
