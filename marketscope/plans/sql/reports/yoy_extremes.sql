-- reads: exploratory
SELECT side, CAST(pos AS INTEGER) AS pos, state_fips, county_fips, qcew_industry_code, period_id, qtrly_estabs, estabs_lag4, estabs_yoy FROM (
  SELECT 'high' AS side, row_number() OVER (ORDER BY estabs_yoy DESC NULLS LAST, state_fips, county_fips, qcew_industry_code, period_id) AS pos, * FROM exploratory
  UNION ALL
  SELECT 'low' AS side, row_number() OVER (ORDER BY estabs_yoy ASC NULLS LAST, state_fips, county_fips, qcew_industry_code, period_id) AS pos, * FROM exploratory
) t WHERE pos <= 50
