-- March 2024 pings (by arrival date) on the grid at resolutions 10 and 8, with every matching cell-map row.
WITH p AS (
    SELECT CAST(hash_msisdn AS VARCHAR) AS msisdn, calling_date, datetime,
           TRY_CAST(trim(latitude) AS DOUBLE) AS latitude,
           TRY_CAST(trim(longitude) AS DOUBLE) AS longitude
    FROM pings
    WHERE calling_date LIKE '2024-03%'
),
g AS (
    SELECT *,
           CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN
               '10_' || CAST(CAST(floor((latitude + 90.0) / 0.0025) AS BIGINT) AS VARCHAR)
               || '_' || CAST(CAST(floor((longitude + 180.0) / 0.0025) AS BIGINT) AS VARCHAR) END AS h3_10,
           CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN
               '8_' || CAST(CAST(floor((latitude + 90.0) / 0.01) AS BIGINT) AS VARCHAR)
               || '_' || CAST(CAST(floor((longitude + 180.0) / 0.01) AS BIGINT) AS VARCHAR) END AS h3_8
    FROM p
)
SELECT g.msisdn, g.calling_date, g.datetime, g.latitude, g.longitude, g.h3_10, g.h3_8, m.kab, m.kec
FROM g LEFT JOIN cell_map m ON g.h3_10 = m.h3_10
