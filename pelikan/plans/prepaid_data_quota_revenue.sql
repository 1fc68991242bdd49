-- Prepaid data-quota revenue of event date 2024-06-03 (run date 2024-06-05): seized or used quota as ledger rows.
WITH feed AS (
    SELECT *,
           string_split(ifrs_param, '$') AS params,
           CASE WHEN rev_seized > 0 THEN 'UPCC-SEIZED' ELSE 'UPCC_USAGE' END AS src
    FROM data_usage
    WHERE event_date = '2024-06-03' AND pre_post_flag = 1
      AND substr(quota_extended_attribute, 19, 2) = '00'
      AND trigger_type IN (2, 3, 18, 100, 111, 116, 119, 136, 138)
)
SELECT
    trx_date,
    CASE WHEN ts_ifrs IS NULL THEN NULL
         ELSE substr(ts_ifrs, 1, 4) || '-' || substr(ts_ifrs, 5, 2) || '-' || substr(ts_ifrs, 7, 2) END AS purchase_date,
    quota_extended_attribute AS transaction_id, subs_id, msisdn, price_plan_id, brand,
    CAST(1 AS TINYINT) AS pre_post_flag, cust_type_desc, cust_subtype_desc, customer_sub_segment, lac, ci,
    lacci_id_ifrs AS lacci_id, node_type AS node,
    coalesce(nullif(area_sales_ifrs, ''), 'UNKNOWN') AS area_sales,
    coalesce(nullif(region_sales_ifrs, ''), 'UNKNOWN') AS region_sales,
    coalesce(nullif(branch_ifrs, ''), 'UNKNOWN') AS branch,
    coalesce(nullif(sub_branch_ifrs, ''), 'UNKNOWN') AS subbranch,
    coalesce(nullif(cluster_ifrs, ''), 'UNKNOWN') AS cluster_sales,
    coalesce(nullif(provinsi_ifrs, ''), 'UNKNOWN') AS provinsi,
    coalesce(nullif(kabupaten_ifrs, ''), 'UNKNOWN') AS kabupaten,
    coalesce(nullif(kecamatan_ifrs, ''), 'UNKNOWN') AS kecamatan,
    coalesce(nullif(kelurahan_ifrs, ''), 'UNKNOWN') AS kelurahan,
    lacci_closing_flag_ifrs AS lacci_closing_flag, sigma_business_id, sigma_rules_id, package_id AS sku,
    l1_payu, l2_service_type, l3_allowance_type, l4_product_category, l5_product,
    '' AS l1_ias, '' AS l2_ias, '' AS l3_ias, commercial_name, channel, validity AS pack_validity,
    CAST(sum(rev_per_usage) AS DECIMAL(38, 15)) AS rev_per_usage,
    CAST(sum(rev_seized) AS DECIMAL(38, 15)) AS rev_seized,
    CAST(0 AS INTEGER) AS dur,
    CAST(count(*) AS INTEGER) AS trx,
    CAST(sum(quota_usage) AS BIGINT) AS vol,
    cust_id, service_name AS profile_name, quota_name,
    CASE WHEN ifrs_param IS NULL OR len(params) < 10 THEN '0' ELSE params[10] END AS service_filter,
    '' AS price_plan_name, channel_id, site_id, site_name, region_hlr, city_hlr,
    '2024-06-05' AS load_date, '2024-06-03' AS event_date, src AS source
FROM feed
GROUP BY ALL
