-- Valid 8-digit coordinates with their digit values as doubles.
WITH d AS (
  SELECT DISTINCT ON (_id) _id, coordinate FROM coordinates
), v AS (
  SELECT _id, coordinate,
         list_transform(string_split(coordinate, ''), lambda x: CAST(unicode(x) - 48 AS DOUBLE)) AS f
  FROM d WHERE regexp_full_match(coordinate, '[0-9]{8}')
)
SELECT _id, coordinate, f AS features FROM v
