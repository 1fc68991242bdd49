-- Allowance class of every allocation row: DATA, SMS, VOICE or NONUSAGE, first match on the upper-cased text.
SELECT transaction_id, allowance_sub_type,
       CASE WHEN upper(allowance_sub_type) LIKE '%DATA%' OR upper(allowance_sub_type) LIKE '%UPCC%' THEN 'DATA'
            WHEN upper(allowance_sub_type) LIKE '%SMS%' THEN 'SMS'
            WHEN upper(allowance_sub_type) LIKE '%VOICE%' THEN 'VOICE'
            ELSE 'NONUSAGE' END AS allowance
FROM allocations
