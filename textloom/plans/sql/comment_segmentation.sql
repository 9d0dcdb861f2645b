-- Cleaned comments cut between characters that don't belong together.
WITH t AS (
  SELECT _id, replace(replace(replace(replace(content, chr(10), ''), chr(13), ''), ':', ''), chr(92), '') AS text
  FROM (SELECT DISTINCT ON (_id) _id, content FROM comments)
), c AS (
  SELECT _id, text, CASE WHEN text = '' THEN [] ELSE string_split(text, '') END AS cs FROM t
), p AS (
  SELECT _id, unnest(cs) AS a, unnest(list_append(cs[2:], NULL)) AS b, unnest(range(len(cs))) AS i FROM c
), f AS (
  SELECT a, CAST(count(*) AS HUGEINT) AS n FROM p GROUP BY a
), w AS (
  SELECT a, b, CAST(count(*) AS HUGEINT) AS n FROM p WHERE b IS NOT NULL GROUP BY a, b
), bound AS (
  SELECT w.a, w.b FROM w JOIN f fa ON fa.a = w.a JOIN f fb ON fb.a = w.b
  WHERE w.n > 10 AND w.n * (SELECT sum(n) FROM f) > 10 * fa.n * fb.n
), marked AS (
  SELECT _id, i, p.a || CASE WHEN p.b IS NULL OR bound.a IS NOT NULL THEN '' ELSE chr(10) END AS part
  FROM p LEFT JOIN bound ON bound.a = p.a AND bound.b = p.b
), joined AS (
  SELECT _id, string_agg(part, '' ORDER BY i) AS line FROM marked GROUP BY _id
)
SELECT t._id, CASE WHEN text = '' THEN [] ELSE string_split(line, chr(10)) END AS words
FROM t LEFT JOIN joined ON joined._id = t._id
