-- Bigram-to-trigram and trigram-to-next-bigram links of raw content.
WITH c AS (
  SELECT string_split(content, '') AS cs
  FROM (SELECT DISTINCT ON (_id) _id, content FROM comments)
  WHERE content IS NOT NULL
), e AS (
  SELECT unnest(list_transform(list_zip(cs[1:len(cs) - 2], cs[2:len(cs) - 1], cs[3:len(cs)]),
                               lambda x: {'src': x[2] || x[3], 'dst': x[1] || x[2] || x[3]})) AS e FROM c WHERE len(cs) >= 3
  UNION ALL
  SELECT unnest(list_transform(list_zip(cs[1:len(cs) - 3], cs[2:len(cs) - 2], cs[3:len(cs) - 1], cs[4:len(cs)]),
                               lambda x: {'src': x[1] || x[2] || x[3], 'dst': x[3] || x[4]})) FROM c WHERE len(cs) >= 4
)
SELECT e.src AS src, e.dst AS dst, CAST(count(*) AS BIGINT) AS weight FROM e GROUP BY 1, 2
