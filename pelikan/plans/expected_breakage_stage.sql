-- Expected unused quota of the good allocations of 2024-06-03 (run date 2024-06-05), priced by the newest seized rates.
WITH cells AS (
    SELECT DISTINCT msisdn, lacci_id, area_sales, region_sales, branch, subbranch, cluster_sales,
           provinsi, kabupaten, kecamatan, kelurahan, node_type, event_date
    FROM subscriber_cells
    WHERE event_date IN ('2024-06-03', '2024-05-01')
),
best AS (
    SELECT * FROM cells QUALIFY lacci_id = max(lacci_id) OVER (PARTITION BY event_date, msisdn)
),
da AS (SELECT * FROM best WHERE event_date = '2024-06-03'),
mo AS (SELECT * FROM best WHERE event_date = '2024-05-01'),
loc AS (
    SELECT coalesce(da.msisdn, mo.msisdn) AS msisdn,
           coalesce(da.lacci_id, mo.lacci_id) AS lacci_id,
           coalesce(da.area_sales, mo.area_sales) AS area_sales,
           coalesce(da.region_sales, mo.region_sales) AS region_sales,
           coalesce(da.branch, mo.branch) AS branch,
           coalesce(da.subbranch, mo.subbranch) AS subbranch,
           coalesce(da.cluster_sales, mo.cluster_sales) AS cluster_sales,
           coalesce(da.provinsi, mo.provinsi) AS provinsi,
           coalesce(da.kabupaten, mo.kabupaten) AS kabupaten,
           coalesce(da.kecamatan, mo.kecamatan) AS kecamatan,
           coalesce(da.kelurahan, mo.kelurahan) AS kelurahan,
           coalesce(da.node_type, mo.node_type) AS node_type
    FROM da FULL OUTER JOIN mo ON da.msisdn = mo.msisdn
),
prof AS (
    SELECT msisdn, region_hlr, brand, cust_type_desc, cust_subtype_desc, customer_sub_segment
    FROM subscriber_profile WHERE event_date = '2024-06-03'
),
enriched AS (
    SELECT a.trx_date, a.transaction_id, a.sku, a.business_id, a.rules_id, a.msisdn, p.brand, p.region_hlr,
           a.non_usage_flag,
           CASE WHEN upper(a.allowance_sub_type) LIKE '%DATA%' OR upper(a.allowance_sub_type) LIKE '%UPCC%' THEN 'DATA'
                WHEN upper(a.allowance_sub_type) LIKE '%SMS%' THEN 'SMS'
                WHEN upper(a.allowance_sub_type) LIKE '%VOICE%' THEN 'VOICE'
                ELSE 'NONUSAGE' END AS allowance,
           a.allowance_sub_type, a.allowances_descriptions, a.quota_name, a.bonus_apps_id, a.profile_name,
           p.cust_type_desc, p.cust_subtype_desc, p.customer_sub_segment, l.lacci_id, l.area_sales,
           l.region_sales, l.branch, l.subbranch, l.cluster_sales, l.provinsi, l.kabupaten, l.kecamatan,
           l.kelurahan, l.node_type, a.alloc_tp, a.event_date
    FROM allocations a
    LEFT JOIN prof p ON a.msisdn = p.msisdn
    LEFT JOIN loc l ON a.msisdn = l.msisdn
    WHERE a.event_date = '2024-06-03' AND a.status = 'OK00'
      AND lower(p.brand) IS DISTINCT FROM 'nusapasca'
),
rates AS (
    SELECT * FROM breakage_rates WHERE event_date = (SELECT max(event_date) FROM breakage_rates)
)
SELECT e.trx_date, e.transaction_id, e.sku, e.business_id, e.rules_id, e.msisdn, e.brand, e.region_hlr,
       e.non_usage_flag, e.allowance, e.allowance_sub_type, e.allowances_descriptions, e.quota_name,
       e.bonus_apps_id, e.profile_name, e.cust_type_desc, e.cust_subtype_desc, e.customer_sub_segment,
       e.lacci_id, e.area_sales, e.region_sales, e.branch, e.subbranch, e.cluster_sales, e.provinsi,
       e.kabupaten, e.kecamatan, e.kelurahan, e.node_type,
       round(sum(e.alloc_tp * r.seized_rate), 2) AS breakage,
       e.event_date
FROM enriched e
JOIN rates r ON e.allowance = r.allowance_type AND e.region_sales = r.region
GROUP BY ALL
