-- PageRank of two-character words over the distinct overlapping-word
-- transitions; delta-form, unrolled for 150 rounds (rounds after the last
-- message change nothing).
WITH RECURSIVE c AS (
  SELECT string_split(content, '') AS cs
  FROM (SELECT DISTINCT ON (_id) _id, content FROM comments)
  WHERE content IS NOT NULL
), t AS (
  SELECT DISTINCT unnest(list_transform(list_zip(cs[1:len(cs) - 2], cs[2:len(cs) - 1], cs[3:len(cs)]),
                   lambda x: {'src': CASE WHEN unicode(x[1]) < 100000 AND unicode(x[2]) < 100000 THEN CAST(unicode(x[1]) AS BIGINT) * 100000 + unicode(x[2]) ELSE -(CAST(unicode(x[1]) AS BIGINT) * 1114112 + unicode(x[2])) END,
                              'dst': CASE WHEN unicode(x[2]) < 100000 AND unicode(x[3]) < 100000 THEN CAST(unicode(x[2]) AS BIGINT) * 100000 + unicode(x[3]) ELSE -(CAST(unicode(x[2]) AS BIGINT) * 1114112 + unicode(x[3])) END,
                              'src_word': x[1] || x[2], 'dst_word': x[2] || x[3]})) AS e
  FROM c WHERE len(cs) >= 3
), words AS (
  SELECT DISTINCT e.src AS id, e.src_word AS word FROM t
  UNION
  SELECT DISTINCT e.dst, e.dst_word FROM t
), edges AS (
  SELECT e.src AS src, e.dst AS dst FROM t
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
SELECT pr.id, words.word, pr.rank FROM pr JOIN words ON words.id = pr.id WHERE pr.it = 150
