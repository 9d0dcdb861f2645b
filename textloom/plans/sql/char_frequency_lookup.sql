-- Each character's frequency from the valid record with the largest seq
-- naming it; the dst side wins within a record.
WITH t AS (
  SELECT seq, "from", "to",
         trim("count", ' ') AS c, trim("fromCount", ' ') AS fc, trim("toCount", ' ') AS tc
  FROM edge_info
), v AS (
  SELECT seq, substring("from", 1, 1) AS src, substring("to", 1, 1) AS dst,
         try_cast(fc AS BIGINT) AS fc, try_cast(tc AS BIGINT) AS tc
  FROM t
  WHERE length("from") > 0 AND length("to") > 0
    AND regexp_full_match(c, '[0-9]+') AND try_cast(c AS BIGINT) IS NOT NULL
    AND regexp_full_match(fc, '[0-9]+') AND try_cast(fc AS BIGINT) IS NOT NULL
    AND regexp_full_match(tc, '[0-9]+') AND try_cast(tc AS BIGINT) IS NOT NULL
), sides AS (
  SELECT src AS token, fc AS freq, seq * 2 AS ord FROM v
  UNION ALL
  SELECT dst AS token, tc AS freq, seq * 2 + 1 AS ord FROM v
)
SELECT token, CAST(arg_max(freq, ord) AS BIGINT) AS freq FROM sides GROUP BY token
