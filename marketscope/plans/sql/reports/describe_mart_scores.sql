-- reads: opportunity_mart
SELECT metric, count(value) AS count, avg(value) AS mean, CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std,
  min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM (
  SELECT 'ongoing_growth_score' AS metric, CAST(ongoing_growth_score AS DOUBLE) AS value FROM opportunity_mart
  UNION ALL SELECT 'expected_growth_score' AS metric, CAST(expected_growth_score AS DOUBLE) AS value FROM opportunity_mart
  UNION ALL SELECT 'lending_penetration_score' AS metric, CAST(lending_penetration_score AS DOUBLE) AS value FROM opportunity_mart
  UNION ALL SELECT 'low_lending_penetration_score' AS metric, CAST(low_lending_penetration_score AS DOUBLE) AS value FROM opportunity_mart
  UNION ALL SELECT 'underserved_score' AS metric, CAST(underserved_score AS DOUBLE) AS value FROM opportunity_mart
  UNION ALL SELECT 'lender_fragmentation_score' AS metric, CAST(lender_fragmentation_score AS DOUBLE) AS value FROM opportunity_mart
  UNION ALL SELECT 'lending_momentum_score' AS metric, CAST(lending_momentum_score AS DOUBLE) AS value FROM opportunity_mart
  UNION ALL SELECT 'final_opportunity_score' AS metric, CAST(final_opportunity_score AS DOUBLE) AS value FROM opportunity_mart
) t GROUP BY metric
