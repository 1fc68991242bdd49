-- Charging location of each subscriber for run date 2024-06-05: the 2024-06-03 snapshot, else the 2024-05-01 one.
WITH cols AS (
    SELECT DISTINCT msisdn, lacci_id, area_sales, region_sales, branch, subbranch, cluster_sales,
           provinsi, kabupaten, kecamatan, kelurahan, node_type, event_date
    FROM subscriber_cells
    WHERE event_date IN ('2024-06-03', '2024-05-01')
),
best AS (
    SELECT * FROM cols
    QUALIFY lacci_id = max(lacci_id) OVER (PARTITION BY event_date, msisdn)
),
a AS (SELECT * FROM best WHERE event_date = '2024-06-03'),
b AS (SELECT * FROM best WHERE event_date = '2024-05-01')
SELECT coalesce(a.msisdn, b.msisdn) AS msisdn,
       coalesce(a.lacci_id, b.lacci_id) AS lacci_id,
       coalesce(a.area_sales, b.area_sales) AS area_sales,
       coalesce(a.region_sales, b.region_sales) AS region_sales,
       coalesce(a.branch, b.branch) AS branch,
       coalesce(a.subbranch, b.subbranch) AS subbranch,
       coalesce(a.cluster_sales, b.cluster_sales) AS cluster_sales,
       coalesce(a.provinsi, b.provinsi) AS provinsi,
       coalesce(a.kabupaten, b.kabupaten) AS kabupaten,
       coalesce(a.kecamatan, b.kecamatan) AS kecamatan,
       coalesce(a.kelurahan, b.kelurahan) AS kelurahan,
       coalesce(a.node_type, b.node_type) AS node_type
FROM a FULL OUTER JOIN b ON a.msisdn = b.msisdn
