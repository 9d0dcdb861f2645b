-- Each relationship with one over the out-degree of its source.
SELECT src, dst, 1.0 / count(*) OVER (PARTITION BY src) AS p FROM relationships
