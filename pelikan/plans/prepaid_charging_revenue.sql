-- Prepaid usage-charging revenue of event date 2024-06-03 (run date 2024-06-05) as ledger rows (source CHG).
WITH feed AS (
    SELECT * FROM charging WHERE event_date = '2024-06-03' AND pre_post_flag = 1
),
mapped AS (
    SELECT
        trx_date,
        CASE WHEN timestamp_ifrs IS NULL THEN NULL
             ELSE substr(timestamp_ifrs, 1, 4) || '-' || substr(timestamp_ifrs, 5, 2) || '-' || substr(timestamp_ifrs, 7, 2)
        END AS purchase_date,
        transaction_id, subs_id, msisdn, price_plan_id, brand, cust_type_desc, cust_subtype_desc,
        customer_sub_segment, lac, ci, lacci_id_ifrs AS lacci_id, node,
        coalesce(nullif(area_sales, ''), 'UNKNOWN') AS area_sales,
        coalesce(nullif(region_sales, ''), 'UNKNOWN') AS region_sales,
        coalesce(nullif(branch, ''), 'UNKNOWN') AS branch,
        coalesce(nullif(subbranch, ''), 'UNKNOWN') AS subbranch,
        coalesce(nullif(cluster_sales, ''), 'UNKNOWN') AS cluster_sales,
        coalesce(nullif(provinsi, ''), 'UNKNOWN') AS provinsi,
        coalesce(nullif(kabupaten, ''), 'UNKNOWN') AS kabupaten,
        coalesce(nullif(kecamatan, ''), 'UNKNOWN') AS kecamatan,
        coalesce(nullif(kelurahan, ''), 'UNKNOWN') AS kelurahan,
        lacci_closing_flag, sigma_business_id, sigma_rules_id, sku, l1_payu, l2_service_type,
        l3_allowance_type, l4_product_category, l5_product, commercial_name, channel,
        validity AS pack_validity, cust_id, item_id AS quota_name, service_filter, price_plan_name,
        channel_id, site_id, site_name, region_hlr, city_hlr,
        rev_per_usage, call_duration, event_allowance_consumed, total_volume
    FROM feed
)
SELECT
    trx_date, purchase_date, transaction_id, subs_id, msisdn, price_plan_id, brand,
    CAST(1 AS TINYINT) AS pre_post_flag, cust_type_desc, cust_subtype_desc, customer_sub_segment,
    lac, ci, lacci_id, node, area_sales, region_sales, branch, subbranch, cluster_sales, provinsi,
    kabupaten, kecamatan, kelurahan, lacci_closing_flag, sigma_business_id, sigma_rules_id, sku,
    l1_payu, l2_service_type, l3_allowance_type, l4_product_category, l5_product,
    '' AS l1_ias, '' AS l2_ias, '' AS l3_ias, commercial_name, channel, pack_validity,
    CAST(sum(rev_per_usage) AS DECIMAL(38, 15)) AS rev_per_usage,
    CAST(0 AS DECIMAL(38, 15)) AS rev_seized,
    CAST(sum(call_duration) AS INTEGER) AS dur,
    CAST(sum(event_allowance_consumed) AS INTEGER) AS trx,
    CAST(sum(total_volume) AS BIGINT) AS vol,
    cust_id, '' AS profile_name, quota_name, service_filter, price_plan_name, channel_id, site_id,
    site_name, region_hlr, city_hlr,
    '2024-06-05' AS load_date, '2024-06-03' AS event_date, 'CHG' AS source
FROM mapped
GROUP BY ALL
