-- Vertices of the property graph with defaults for endpoints without a person.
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
SELECT id, name, position, present FROM vertices
