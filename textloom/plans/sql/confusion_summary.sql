-- Test size, class sizes and correct predictions of the member classifier.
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
  SELECT row_number() OVER () AS rid, source_file, id, cluster, coordinate,
         CASE WHEN cluster = 1 THEN 0 ELSE 1 END AS label,
         list_transform(string_split(coordinate, ''), lambda x: CAST(unicode(x) - 48 AS DOUBLE)) AS f,
         CASE WHEN CAST(('0x' || substr(md5('42:' || id), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.7
              THEN 'train' ELSE 'test' END AS split
  FROM members
), counts AS (
  SELECT label, count(*) AS n_c,
         [sum(f[1]), sum(f[2]), sum(f[3]), sum(f[4]), sum(f[5]), sum(f[6]), sum(f[7]), sum(f[8])] AS s
  FROM lab WHERE split = 'train' GROUP BY label
), tot AS (
  SELECT sum(n_c) AS n, count(*) AS c FROM counts
), params AS (
  SELECT label, ln((n_c + 1.0) / (n + c)) AS log_prior, s, list_sum(s) AS st FROM counts, tot
), thetas AS (
  SELECT label, log_prior, list_transform(s, lambda x: ln((x + 1.0) / (st + 8))) AS theta FROM params
), scores AS (
  SELECT l.rid, p.label AS cand,
         p.log_prior + list_sum(list_transform(list_zip(l.f, p.theta), lambda z: z[1] * z[2])) AS score
  FROM lab l, thetas p
), pred AS (
  SELECT rid, CAST(first(cand ORDER BY score DESC, cand ASC) AS INTEGER) AS prediction FROM scores GROUP BY rid
), scored AS (
  SELECT lab.*, pred.prediction,
         CASE WHEN split = 'train' THEN NULL
              WHEN label = 0 AND prediction = 0 THEN 'pc' WHEN label = 0 THEN 'pe'
              WHEN prediction = 1 THEN 'nc' ELSE 'ne' END AS outcome
  FROM lab JOIN pred ON lab.rid = pred.rid
)
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS positive,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS negative,
       CAST(count(*) FILTER (WHERE label = prediction) AS BIGINT) AS correct,
       CAST(count(*) FILTER (WHERE outcome = 'pc') AS BIGINT) AS pc,
       CAST(count(*) FILTER (WHERE outcome = 'nc') AS BIGINT) AS nc,
       CAST(count(*) FILTER (WHERE outcome = 'pe') AS BIGINT) AS pe,
       CAST(count(*) FILTER (WHERE outcome = 'ne') AS BIGINT) AS ne
FROM scored WHERE split = 'test'
