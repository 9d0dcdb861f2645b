-- Clusters of every run with the nearest cluster of the first run, by their centres.
WITH a AS (
  SELECT source_file, CASE WHEN suffix(value, chr(13)) THEN substring(value, 1, length(value) - 1) ELSE value END AS v1
  FROM member_lines
), b AS (
  SELECT source_file, CASE WHEN suffix(v1, ',') THEN substring(v1, 1, length(v1) - 1) ELSE v1 END AS line FROM a
), m AS (
  SELECT CASE WHEN contains(source_file, '/') THEN regexp_replace(source_file, '/[^/]*$', '') ELSE source_file END AS run,
         TRY_CAST(regexp_extract(line, '^\(([0-9]+),', 1) AS INTEGER) AS cluster,
         unnest(regexp_extract_all(line, '\(([^,() ]+),([0-9]+)\)', 2)) AS coordinate
  FROM b
  WHERE regexp_full_match(line, '\(([0-9]+),\[(?:\(([^,() ]+),([0-9]{8})\)(?:, \(([^,() ]+),([0-9]{8})\))*)?\]\)')
), c AS (
  SELECT run, cluster, count(*) AS members,
         list_transform(range(1, 9), lambda i: list_avg(list_transform(list(coordinate), lambda x: CAST(substring(x, i, 1) AS DOUBLE)))) AS center
  FROM m WHERE cluster IS NOT NULL GROUP BY run, cluster
), pairs AS (
  SELECT c.*, base.cluster AS base_cluster, list_distance(c.center, base.center) AS distance
  FROM c, c AS base WHERE base.run = (SELECT min(run) FROM c)
)
SELECT run, cluster, members, center, base_cluster, distance FROM pairs
QUALIFY row_number() OVER (PARTITION BY run, cluster ORDER BY distance, base_cluster) = 1
