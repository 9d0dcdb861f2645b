-- Strings of two to four Chinese characters that hold together and stand in
-- varied surroundings, from the counts of all strings.
WITH t AS (
  SELECT replace(replace(replace(replace(content, chr(10), ''), chr(13), ''), ':', ''), chr(92), '') AS text
  FROM (SELECT DISTINCT ON (_id) _id, content FROM comments)
), i AS (
  SELECT text, unnest(range(1, length(text) + 1)) AS i FROM t WHERE text != ''
), s AS (
  SELECT substring(text, i, n) AS word, CASE WHEN i > 1 THEN substring(text, i - 1, 1) ELSE '' END AS before, substring(text, i + n, 1) AS after
  FROM i, (SELECT unnest([1, 2, 3, 4]) AS n) WHERE i + n - 1 <= length(text)
), total AS (
  SELECT CAST(count(*) AS DOUBLE) AS n FROM i
), f AS (
  SELECT word, count(*) AS freq FROM s WHERE regexp_full_match(word, '[\x{4E00}-\x{9FFF}]+') GROUP BY word HAVING count(*) > 10
), split AS (
  SELECT word, freq, unnest(range(1, length(word))) AS k FROM f
), tied AS (
  SELECT split.word, split.freq, min(ln(split.freq * total.n / (a.freq * b.freq))) AS cohesion
  FROM split, total, f a, f b
  WHERE a.word = substring(split.word, 1, k) AND b.word = substring(split.word, k + 1)
  GROUP BY split.word, split.freq HAVING min(ln(split.freq * total.n / (a.freq * b.freq))) >= 2
), sides AS (
  SELECT word, 'before' AS side, before AS c, count(*) AS n FROM s SEMI JOIN tied USING (word) GROUP BY ALL
  UNION ALL
  SELECT word, 'after' AS side, after AS c, count(*) AS n FROM s SEMI JOIN tied USING (word) GROUP BY ALL
), entropies AS (
  SELECT word, side, -sum(n / freq * ln(n / freq)) AS h FROM sides JOIN tied USING (word) GROUP BY word, side
)
SELECT word, freq, cohesion, min(h) AS freedom FROM tied JOIN entropies USING (word)
GROUP BY word, freq, cohesion HAVING min(h) >= 1
