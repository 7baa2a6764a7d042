-- reads: opportunity_mart
SELECT state_fips, county_fips, qcew_industry_code, total_final_score,
  CAST(CASE WHEN total_final_score IS NOT NULL THEN dense_rank() OVER (ORDER BY total_final_score DESC) END AS INTEGER) AS opportunity_rank
FROM (SELECT state_fips, county_fips, qcew_industry_code, sum(final_opportunity_score) AS total_final_score
      FROM opportunity_mart GROUP BY ALL) t
