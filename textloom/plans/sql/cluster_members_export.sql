-- One membership line per first-digit cluster 0-9, members in id order.
WITH d AS (
  SELECT DISTINCT ON (_id) _id, coordinate FROM coordinates
), v AS (
  SELECT _id, coordinate,
         list_transform(string_split(coordinate, ''), lambda x: CAST(unicode(x) - 48 AS DOUBLE)) AS f
  FROM d WHERE regexp_full_match(coordinate, '[0-9]{8}')
)
SELECT k.cluster,
       '(' || CAST(k.cluster AS VARCHAR) || ',[' ||
       coalesce(string_agg('(' || v._id || ',' || v.coordinate || ')', ', ' ORDER BY v._id), '') || '])' AS line
FROM (SELECT CAST(range AS INTEGER) AS cluster FROM range(10)) k
LEFT JOIN v ON CAST(substring(v.coordinate, 1, 1) AS INTEGER) = k.cluster
GROUP BY k.cluster
