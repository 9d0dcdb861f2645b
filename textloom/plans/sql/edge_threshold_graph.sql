-- Usable records counted more than ten times, one edge per record.
SELECT _id,
       substring("from", 1, 1) AS src,
       substring("to", 1, 1) AS dst,
       CAST("count" AS BIGINT) AS weight
FROM char_graph
WHERE length("from") > 0 AND length("to") > 0 AND "count" IS NOT NULL AND "count" > 10
