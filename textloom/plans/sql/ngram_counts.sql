-- Overlapping bigram and trigram counts of raw content.
WITH c AS (
  SELECT string_split(content, '') AS cs
  FROM (SELECT DISTINCT ON (_id) _id, content FROM comments)
  WHERE content IS NOT NULL
), g AS (
  SELECT unnest(list_transform(list_zip(cs[1:len(cs) - 1], cs[2:len(cs)]), lambda x: x[1] || x[2])) AS gram FROM c WHERE len(cs) >= 2
  UNION ALL
  SELECT unnest(list_transform(list_zip(cs[1:len(cs) - 2], cs[2:len(cs) - 1], cs[3:len(cs)]), lambda x: x[1] || x[2] || x[3])) FROM c WHERE len(cs) >= 3
)
SELECT gram, CAST(length(gram) AS INTEGER) AS n, CAST(count(*) AS BIGINT) AS freq FROM g GROUP BY gram
