-- Pair counts with both characters' total frequencies.
WITH c AS (
  SELECT _id, string_split(replace(replace(replace(replace(content, chr(10), ''), chr(13), ''), ':', ''), chr(92), ''), '') AS cs
  FROM (SELECT DISTINCT ON (_id) _id, content FROM comments)
  WHERE content IS NOT NULL AND length(replace(replace(replace(replace(content, chr(10), ''), chr(13), ''), ':', ''), chr(92), '')) > 0
), p AS (
  SELECT unnest(list_zip(cs[1:len(cs) - 1], cs[2:len(cs)])) AS z FROM c
), w AS (
  SELECT z[1] AS src, z[2] AS dst, CAST(count(*) AS BIGINT) AS weight FROM p GROUP BY 1, 2
), f AS (
  SELECT ch, CAST(count(*) AS BIGINT) AS freq FROM (SELECT unnest(cs) AS ch FROM c) GROUP BY ch
)
SELECT w.src AS "from", w.dst AS "to", w.weight AS "count", fs.freq AS "fromCount", fd.freq AS "toCount"
FROM w JOIN f fs ON fs.ch = w.src JOIN f fd ON fd.ch = w.dst
