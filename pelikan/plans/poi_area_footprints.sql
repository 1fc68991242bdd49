-- Points of interest per resolution-7 parent cell, with the number of their resolution-10 cells there.
WITH c AS (
    SELECT poi_id, poi, h3_10,
           '7_' || CAST(CAST(split_part(h3_10, '_', 2) AS BIGINT) >> 3 AS VARCHAR)
               || '_' || CAST(CAST(split_part(h3_10, '_', 3) AS BIGINT) >> 3 AS VARCHAR) AS h3_7
    FROM cell_map
    WHERE poi_id IS NOT NULL
)
SELECT poi_id, poi, h3_7, count(DISTINCT h3_10) AS cells
FROM c
GROUP BY 1, 2, 3
