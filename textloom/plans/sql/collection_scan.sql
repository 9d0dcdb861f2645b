-- Edge-info records whose three counts are all valid non-negative bigints.
WITH t AS (
  SELECT _id, seq, "from", "to",
         trim("count", ' ') AS c, trim("fromCount", ' ') AS fc, trim("toCount", ' ') AS tc
  FROM edge_info
), typed AS (
  SELECT _id, seq, "from", "to",
         CASE WHEN regexp_full_match(c, '[0-9]+') THEN try_cast(c AS BIGINT) END AS "count",
         CASE WHEN regexp_full_match(fc, '[0-9]+') THEN try_cast(fc AS BIGINT) END AS "fromCount",
         CASE WHEN regexp_full_match(tc, '[0-9]+') THEN try_cast(tc AS BIGINT) END AS "toCount"
  FROM t
)
SELECT * FROM typed
WHERE "count" IS NOT NULL AND "fromCount" IS NOT NULL AND "toCount" IS NOT NULL
