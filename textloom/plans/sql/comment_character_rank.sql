-- Raw comments to ranked characters: merged pair edges of weight above 0,
-- character frequencies of the cleaned text, delta-form PageRank unrolled for
-- 150 rounds (rounds after the last message change nothing).
WITH RECURSIVE c AS (
  SELECT string_split(replace(replace(replace(replace(content, chr(10), ''), chr(13), ''), ':', ''), chr(92), ''), '') AS cs
  FROM (SELECT DISTINCT ON (_id) _id, content FROM comments)
  WHERE content IS NOT NULL AND length(replace(replace(replace(replace(content, chr(10), ''), chr(13), ''), ':', ''), chr(92), '')) > 0
), w AS (
  SELECT z[1] AS src, z[2] AS dst, count(*) AS weight
  FROM (SELECT unnest(list_zip(cs[1:len(cs) - 1], cs[2:len(cs)])) AS z FROM c WHERE len(cs) >= 2)
  GROUP BY 1, 2
), f AS (
  SELECT ch, CAST(count(*) AS BIGINT) AS freq FROM (SELECT unnest(cs) AS ch FROM c) GROUP BY ch
), edges AS (
  SELECT src, dst FROM w WHERE weight > 0
), links AS (
  SELECT src, dst, count(*) * 1.0 / sum(count(*)) OVER (PARTITION BY src) AS p FROM edges GROUP BY src, dst
), verts AS (
  SELECT src AS id FROM edges UNION SELECT dst FROM edges
), links2 AS (
  SELECT src, dst, p, false AS is_self FROM links
  UNION ALL
  SELECT id, id, 0.0, true FROM verts
), pr(it, id, rank, delta, active) AS (
  SELECT 0, id, CAST(0.15 AS DOUBLE), CAST(0.15 AS DOUBLE), true FROM verts
  UNION ALL
  SELECT s.it + 1, l.dst,
         max(CASE WHEN l.is_self THEN s.rank END)
           + coalesce(0.85 * sum(CASE WHEN NOT l.is_self AND s.active AND s.delta > 1e-4 THEN s.delta * l.p END), 0),
         CASE WHEN sum(CASE WHEN NOT l.is_self AND s.active AND s.delta > 1e-4 THEN s.delta * l.p END) IS NULL
              THEN max(CASE WHEN l.is_self THEN s.delta END)
              ELSE 0.85 * sum(CASE WHEN NOT l.is_self AND s.active AND s.delta > 1e-4 THEN s.delta * l.p END) END,
         sum(CASE WHEN NOT l.is_self AND s.active AND s.delta > 1e-4 THEN s.delta * l.p END) IS NOT NULL
  FROM pr s JOIN links2 l ON l.src = s.id
  WHERE s.it < 150
  GROUP BY s.it, l.dst
)
SELECT pr.id AS token, CAST(coalesce(f.freq, 0) AS BIGINT) AS freq, pr.rank FROM pr LEFT JOIN f ON f.ch = pr.id WHERE pr.it = 150
