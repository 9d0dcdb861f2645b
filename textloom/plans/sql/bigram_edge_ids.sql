-- Overlapping-word graph keyed by reversible word ids.
WITH c AS (
  SELECT string_split(content, '') AS cs
  FROM (SELECT DISTINCT ON (_id) _id, content FROM comments)
  WHERE content IS NOT NULL
), e AS (
  SELECT unnest(list_transform(list_zip(cs[1:len(cs) - 2], cs[2:len(cs) - 1], cs[3:len(cs)]),
                               lambda x: {'src': CASE WHEN unicode(x[1]) < 100000 AND unicode(x[2]) < 100000 THEN CAST(unicode(x[1]) AS BIGINT) * 100000 + unicode(x[2]) ELSE -(CAST(unicode(x[1]) AS BIGINT) * 1114112 + unicode(x[2])) END, 'dst': CASE WHEN unicode(x[2]) < 100000 AND unicode(x[3]) < 100000 THEN CAST(unicode(x[2]) AS BIGINT) * 100000 + unicode(x[3]) ELSE -(CAST(unicode(x[2]) AS BIGINT) * 1114112 + unicode(x[3])) END})) AS e FROM c WHERE len(cs) >= 3
)
SELECT e.src AS src, e.dst AS dst, CAST(count(*) AS BIGINT) AS weight FROM e GROUP BY 1, 2
