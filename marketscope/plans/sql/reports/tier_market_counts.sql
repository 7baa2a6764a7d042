-- reads: opportunity_mart
SELECT 'opportunity_tier' AS dimension, opportunity_tier AS tier, count(DISTINCT (state_fips, county_fips, qcew_industry_code)) AS markets
FROM opportunity_mart WHERE period_id = (SELECT max(period_id) FROM opportunity_mart) AND opportunity_tier IS NOT NULL GROUP BY opportunity_tier
UNION ALL
SELECT 'lender_concentration_tier', lender_concentration_tier, count(DISTINCT (state_fips, county_fips, qcew_industry_code))
FROM opportunity_mart WHERE period_id = (SELECT max(period_id) FROM opportunity_mart) AND lender_concentration_tier IS NOT NULL GROUP BY lender_concentration_tier
