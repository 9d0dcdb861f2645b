-- Each comment's text as eight digits: the tenth of all comments in which each measure falls.
WITH t AS (
  SELECT _id, coalesce(replace(replace(replace(replace(content, chr(10), ''), chr(13), ''), ':', ''), chr(92), ''), '') AS text
  FROM (SELECT DISTINCT ON (_id) _id, content FROM comments)
), d AS (
  SELECT _id, text, string_split(text, '') AS cs FROM t WHERE text != ''
), chars AS (
  SELECT _id, c, count(*) AS n FROM (SELECT _id, unnest(cs) AS c FROM d) GROUP BY _id, c
), freqs AS (
  SELECT c, sum(n) AS freq FROM chars GROUP BY c
), m1 AS (
  SELECT _id, sum(n) AS size, count(*) / sum(n) AS variety,
         coalesce(sum(n) FILTER (regexp_full_match(c, '[\x{4E00}-\x{9FFF}]')), 0) / sum(n) AS han,
         coalesce(sum(n) FILTER (regexp_full_match(c, '[0-9A-Za-z]')), 0) / sum(n) AS latin,
         max(n) / sum(n) AS top, sum(n * freq) / sum(n) AS common_chars
  FROM chars JOIN freqs USING (c) GROUP BY _id
), pairs AS (
  SELECT _id, unnest(list_transform(list_zip(cs[1:len(cs) - 1], cs[2:]), lambda z: z[1] || z[2])) AS p FROM d
), pair_freqs AS (
  SELECT p, count(*) AS freq FROM pairs GROUP BY p
), m2 AS (
  SELECT _id, sum(freq) / count(*) AS common_pairs FROM pairs JOIN pair_freqs USING (p) GROUP BY _id
), m AS (
  SELECT _id, size, variety, han, latin, top, count(*) OVER (PARTITION BY text) AS copies, common_chars, coalesce(common_pairs, 0) AS common_pairs
  FROM d JOIN m1 USING (_id) LEFT JOIN m2 USING (_id)
), r AS (
  SELECT _id, count(*) OVER () AS n,
         [rank() OVER (ORDER BY size), rank() OVER (ORDER BY variety), rank() OVER (ORDER BY han), rank() OVER (ORDER BY latin),
          rank() OVER (ORDER BY top), rank() OVER (ORDER BY copies), rank() OVER (ORDER BY common_chars), rank() OVER (ORDER BY common_pairs)] AS ranks
  FROM m
)
SELECT _id, array_to_string(list_transform(ranks, lambda k: 10 * (k - 1) // n), '') AS coordinate FROM r
UNION ALL SELECT _id, '00000000' FROM t WHERE text = ''
