-- Vertex and edge counts of the unpruned character graph.
WITH e AS (
  SELECT substring("from", 1, 1) AS src, substring("to", 1, 1) AS dst
  FROM char_graph
  WHERE length("from") > 0 AND length("to") > 0 AND "count" IS NOT NULL
)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM (SELECT src FROM e UNION SELECT dst FROM e)) AS n_vertices,
       (SELECT CAST(count(*) AS BIGINT) FROM e) AS n_edges
