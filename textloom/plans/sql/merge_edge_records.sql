-- Parallel usable records merged per ordered pair of first code points.
SELECT substring("from", 1, 1) AS src,
       substring("to", 1, 1) AS dst,
       CAST(sum("count") AS BIGINT) AS weight,
       CAST(count(*) AS BIGINT) AS n_records
FROM char_graph
WHERE length("from") > 0 AND length("to") > 0 AND "count" IS NOT NULL
GROUP BY 1, 2
