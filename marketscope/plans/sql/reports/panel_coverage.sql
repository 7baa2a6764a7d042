-- reads: growth_features
SELECT  count(*) AS rows, count(DISTINCT state_fips) AS states, count(DISTINCT (state_fips, county_fips)) AS counties,
  count(DISTINCT qcew_industry_code) AS sectors, CAST(sum(qtrly_estabs) AS BIGINT) AS establishments,
  CAST(sum(avg_monthly_employment) AS DECIMAL(38,2)) AS employment, CAST(sum(total_qtrly_wages) AS BIGINT) AS wages, min(period_id) AS min_period_id, max(period_id) AS max_period_id
FROM growth_features 
