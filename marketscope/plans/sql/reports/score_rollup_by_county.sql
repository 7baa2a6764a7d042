-- reads: opportunity_mart
SELECT state_fips, county_fips, count(*) AS markets, avg(final_opportunity_score) AS mean_final_score,
  max(final_opportunity_score) AS max_final_score
FROM opportunity_mart WHERE period_id = (SELECT max(period_id) FROM opportunity_mart)
GROUP BY state_fips, county_fips
