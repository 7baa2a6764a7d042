-- reads: opportunity_mart
SELECT state_fips, county_fips, qcew_industry_code, expected_growth_score, lending_penetration_score, qtrly_estabs, opportunity_tier
FROM opportunity_mart WHERE period_id = (SELECT max(period_id) FROM opportunity_mart)
