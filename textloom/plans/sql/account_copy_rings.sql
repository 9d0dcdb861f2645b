-- Accounts connected by texts that two or more of them posted.
WITH RECURSIVE t AS (
  SELECT DISTINCT user_id, replace(replace(replace(replace(content, chr(10), ''), chr(13), ''), ':', ''), chr(92), '') AS text
  FROM comments WHERE user_id IS NOT NULL
), shared AS (
  SELECT user_id, text, min(user_id) OVER (PARTITION BY text) AS least FROM t WHERE length(text) >= 10
  QUALIFY count(*) OVER (PARTITION BY text) > 1
), links AS (
  SELECT user_id AS a, least AS b FROM shared UNION SELECT least, user_id FROM shared
), reached AS (
  SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
), rings AS (
  SELECT a AS user_id, min(b) AS ring FROM reached GROUP BY a
)
SELECT user_id, ring, count(*) OVER (PARTITION BY ring) AS accounts,
       (SELECT count(*) FROM shared s WHERE s.user_id = rings.user_id) AS shared_texts
FROM rings
