-- PageRank of every person, rescaled to sum to the vertex count.
-- Delta-form PageRank unrolled for 150 rounds; rounds after the last
-- message change nothing.
WITH RECURSIVE edges AS (
  SELECT src, dst FROM relationships
), links AS (
  SELECT src, dst, count(*) * 1.0 / sum(count(*)) OVER (PARTITION BY src) AS p FROM edges GROUP BY src, dst
), verts AS (
  SELECT src AS id FROM edges UNION SELECT dst FROM edges UNION SELECT id FROM people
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
SELECT id, rank * count(*) OVER () / sum(rank) OVER () AS rank FROM pr WHERE it = 150
