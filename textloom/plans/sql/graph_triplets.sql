-- Every relationship rendered as '<source> <relation> <destination>'.
WITH resolved AS (
  SELECT id,
         first(name ORDER BY name NULLS FIRST, position NULLS FIRST) AS name,
         first(position ORDER BY name NULLS FIRST, position NULLS FIRST) AS position
  FROM people GROUP BY id
), vertices AS (
  SELECT id, name, position, true AS present FROM resolved
  UNION ALL
  SELECT id, 'John Doe', 'Missing', false
  FROM (SELECT src AS id FROM relationships UNION SELECT dst FROM relationships)
  WHERE id NOT IN (SELECT id FROM people)
)
SELECT r.src, r.dst, r.relation, s.name AS src_name, d.name AS dst_name,
       coalesce(s.name, '') || ' ' || coalesce(r.relation, '') || ' ' || coalesce(d.name, '') AS text
FROM relationships r JOIN vertices s ON s.id = r.src JOIN vertices d ON d.id = r.dst
