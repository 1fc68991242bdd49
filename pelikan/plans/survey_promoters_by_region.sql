-- Net promoter score of survey answers by day and sales region of the respondent's newest known location.
WITH answers AS (
  SELECT DISTINCT ON (feedback_id) feedback_id, event_date, msisdn, tnps_score
  FROM feedback
  WHERE kind = 'tnps' AND NOT isnan(tnps_score) AND tnps_score BETWEEN 0 AND 10
), placed AS (
  SELECT a.*, c.region_sales
  FROM answers a LEFT JOIN subscriber_cells c ON c.msisdn = a.msisdn AND c.event_date <= a.event_date
  QUALIFY row_number() OVER (
    PARTITION BY a.feedback_id ORDER BY c.event_date DESC NULLS LAST, c.lacci_id DESC NULLS LAST, c.region_sales NULLS LAST
  ) = 1
)
SELECT event_date, coalesce(nullif(region_sales, ''), 'UNKNOWN') AS region, count(*) AS surveys,
  count(*) FILTER (tnps_score >= 9) AS promoters, count(*) FILTER (tnps_score <= 6) AS detractors,
  100.0::DOUBLE * (count(*) FILTER (tnps_score >= 9) - count(*) FILTER (tnps_score <= 6)) / count(*) AS nps
FROM placed
GROUP BY 1, 2
