WITH lines AS (
    SELECT regexp_replace(regexp_replace(value, '\r\z', ''), ',\z', '') AS line
    FROM member_lines
),
good AS (
    SELECT line, CAST(regexp_extract(line, '^\((\d+),', 1) AS INTEGER) AS cluster
    FROM lines
    WHERE regexp_matches(line, '^\([0-9]+,\[(\([^,() ]+,[0-9]{8}\)(, \([^,() ]+,[0-9]{8}\))*)?\]\)\z')
),
members AS (
    SELECT cluster, unnest(regexp_extract_all(line, '\([^,() ]+,[0-9]{8}\)')) AS m FROM good
)
SELECT
    CASE WHEN cluster = 1 THEN 0 ELSE 1 END::INTEGER AS label,
    regexp_extract(m, ',([0-9]{8})\)', 1) AS coordinate,
    regexp_extract(m, '\(([^,]+),', 1) AS id
FROM members
