-- PageRank of the edge-info graph with each character's last recorded frequency.
-- Delta-form PageRank unrolled for 150 rounds; rounds after the last
-- message change nothing.
WITH RECURSIVE v AS (
  SELECT seq, substring("from", 1, 1) AS src, substring("to", 1, 1) AS dst,
         try_cast(trim("fromCount", ' ') AS BIGINT) AS fc, try_cast(trim("toCount", ' ') AS BIGINT) AS tc
  FROM edge_info
  WHERE length("from") > 0 AND length("to") > 0
    AND regexp_full_match(trim("count", ' '), '[0-9]+') AND try_cast(trim("count", ' ') AS BIGINT) IS NOT NULL
    AND regexp_full_match(trim("fromCount", ' '), '[0-9]+') AND try_cast(trim("fromCount", ' ') AS BIGINT) IS NOT NULL
    AND regexp_full_match(trim("toCount", ' '), '[0-9]+') AND try_cast(trim("toCount", ' ') AS BIGINT) IS NOT NULL
), edges AS (
  SELECT src, dst FROM v
), lookup AS (
  SELECT token, arg_max(freq, ord) AS freq FROM (
    SELECT src AS token, fc AS freq, seq * 2 AS ord FROM v
    UNION ALL
    SELECT dst, tc, seq * 2 + 1 FROM v
  ) GROUP BY token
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
SELECT pr.id AS token, CAST(coalesce(lookup.freq, 0) AS BIGINT) AS freq, pr.rank FROM pr LEFT JOIN lookup ON lookup.token = pr.id WHERE pr.it = 150
