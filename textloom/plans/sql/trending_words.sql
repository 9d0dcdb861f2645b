-- The ten two-character words of each week whose use rose most against the four weeks before.
WITH t AS (
  SELECT _id, CAST(date_trunc('week', created_at) AS DATE) AS week,
         string_split(replace(replace(replace(replace(content, chr(10), ''), chr(13), ''), ':', ''), chr(92), ''), '') AS cs
  FROM (SELECT DISTINCT ON (_id) _id, created_at, content FROM comments) WHERE content IS NOT NULL
), p AS (
  SELECT DISTINCT _id, week, unnest(list_transform(list_zip(cs[1:len(cs) - 1], cs[2:]), lambda z: z[1] || z[2])) AS word FROM t
), w AS (
  SELECT * FROM p WHERE regexp_full_match(word, '[\x{4E00}-\x{9FFF}]{2}')
), c AS (
  SELECT week, word, count(*) AS n FROM w GROUP BY week, word
), totals AS (
  SELECT week, count(DISTINCT _id) AS total FROM w GROUP BY week
), past AS (
  SELECT a.week, a.total, sum(b.total) AS before_total FROM totals a JOIN totals b ON b.week < a.week AND b.week >= a.week - 28 GROUP BY a.week, a.total
), used AS (
  SELECT a.week, a.word, a.n, CAST(coalesce(sum(b.n), 0) AS BIGINT) AS before
  FROM c a LEFT JOIN c b ON a.word = b.word AND b.week < a.week AND b.week >= a.week - 28 GROUP BY a.week, a.word, a.n
), scored AS (
  SELECT week, word, n, before, round(n * ln((n / total) / ((before + 1) / (before_total + 1))), 6) AS score FROM used JOIN past USING (week)
)
SELECT week, CAST(row_number() OVER (PARTITION BY week ORDER BY score DESC, word) AS INTEGER) AS rank, word, n, before, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
