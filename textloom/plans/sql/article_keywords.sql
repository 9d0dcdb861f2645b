-- The ten two-character words most typical of each article's comments.
WITH t AS (
  SELECT _id, article_id, string_split(replace(replace(replace(replace(content, chr(10), ''), chr(13), ''), ':', ''), chr(92), ''), '') AS cs
  FROM (SELECT DISTINCT ON (_id) _id, article_id, content FROM comments) WHERE content IS NOT NULL
), p AS (
  SELECT DISTINCT _id, article_id, unnest(list_transform(list_zip(cs[1:len(cs) - 1], cs[2:]), lambda z: z[1] || z[2])) AS word FROM t
), c AS (
  SELECT article_id, word, count(*) AS n FROM p WHERE regexp_full_match(word, '[\x{4E00}-\x{9FFF}]{2}') GROUP BY article_id, word
), d AS (
  SELECT word, count(*) AS df FROM c GROUP BY word
), scored AS (
  SELECT article_id, word, n, df, round(n * ln((SELECT count(DISTINCT article_id) FROM c) / df), 6) AS score FROM c JOIN d USING (word) WHERE n >= 2
)
SELECT article_id, CAST(row_number() OVER (PARTITION BY article_id ORDER BY score DESC, word) AS INTEGER) AS rank, word, n, df, score
FROM scored QUALIFY rank <= 10
