-- Words of the overlapping-word graph with their id and frequency.
WITH c AS (
  SELECT string_split(content, '') AS cs
  FROM (SELECT DISTINCT ON (_id) _id, content FROM comments)
  WHERE content IS NOT NULL
), w AS (
  SELECT unnest(list_transform(list_zip(cs[1:len(cs) - 1], cs[2:len(cs)]),
                               lambda x: {'word': x[1] || x[2], 'id': CASE WHEN unicode(x[1]) < 100000 AND unicode(x[2]) < 100000 THEN CAST(unicode(x[1]) AS BIGINT) * 100000 + unicode(x[2]) ELSE -(CAST(unicode(x[1]) AS BIGINT) * 1114112 + unicode(x[2])) END})) AS w,
         len(cs) >= 3 AS in_edge
  FROM c
)
SELECT w.id AS id, w.word AS word, CAST(count(*) AS BIGINT) AS freq
FROM w GROUP BY 1, 2 HAVING bool_or(in_edge)
