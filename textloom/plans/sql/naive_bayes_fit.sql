-- Multinomial Naive Bayes parameters trained on every member row.
WITH a AS (
  SELECT source_file,
         CASE WHEN suffix(value, chr(13)) THEN substring(value, 1, length(value) - 1) ELSE value END AS v1
  FROM member_lines
), b AS (
  SELECT source_file, CASE WHEN suffix(v1, ',') THEN substring(v1, 1, length(v1) - 1) ELSE v1 END AS line FROM a
), ok AS (
  SELECT source_file, line FROM b
  WHERE regexp_full_match(line, '\(([0-9]+),\[(?:\(([^,() ]+),([0-9]{8})\)(?:, \(([^,() ]+),([0-9]{8})\))*)?\]\)')
), m AS (
  SELECT source_file, CAST(regexp_extract(line, '^\(([0-9]+),', 1) AS INTEGER) AS cluster,
         regexp_extract_all(line, '\(([^,() ]+),([0-9]+)\)', 1) AS ids,
         regexp_extract_all(line, '\(([^,() ]+),([0-9]+)\)', 2) AS coords
  FROM ok
), members AS (
  SELECT source_file, cluster, unnest(ids) AS id, unnest(coords) AS coordinate FROM m
), lab AS (
  SELECT CASE WHEN cluster = 1 THEN 0 ELSE 1 END AS label,
         list_transform(string_split(coordinate, ''), lambda x: CAST(unicode(x) - 48 AS DOUBLE)) AS f
  FROM members
), counts AS (
  SELECT label, count(*) AS n_c,
         [sum(f[1]), sum(f[2]), sum(f[3]), sum(f[4]), sum(f[5]), sum(f[6]), sum(f[7]), sum(f[8])] AS s
  FROM lab GROUP BY label
), tot AS (
  SELECT sum(n_c) AS n, count(*) AS c FROM counts
), params AS (
  SELECT label, ln((n_c + 1.0) / (n + c)) AS log_prior, s, list_sum(s) AS st FROM counts, tot
), dims AS (
  SELECT label, log_prior, st, unnest(s) AS s_j, unnest(range(0, 8)) AS dim FROM params
)
SELECT CAST(label AS INTEGER) AS label, CAST(dim AS INTEGER) AS dim, log_prior,
       ln((s_j + 1.0) / (st + 8)) AS log_theta
FROM dims
