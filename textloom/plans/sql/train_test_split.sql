-- Keyed split: first 8 hex digits of md5('42:<_id>') over 2^32, train below 0.7.
SELECT _id, coordinate,
       CASE WHEN CAST(('0x' || substr(md5('42:' || _id), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.7
            THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT ON (_id) _id, coordinate FROM coordinates)
