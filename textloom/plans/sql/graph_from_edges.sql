-- Distinct endpoints of usable character-graph records, attribute 0.
WITH e AS (
  SELECT substring("from", 1, 1) AS src, substring("to", 1, 1) AS dst
  FROM char_graph
  WHERE length("from") > 0 AND length("to") > 0 AND "count" IS NOT NULL
)
SELECT token, CAST(0 AS BIGINT) AS attr
FROM (SELECT src AS token FROM e UNION SELECT dst FROM e)
