-- reads: exploratory
SELECT state_fips, county_fips, qcew_industry_code, period_id,
  estabs_lag1, estabs_lag4, estabs_qoq, estabs_yoy, estabs_mean4, estabs_std4,
  employment_lag1, employment_lag4, employment_qoq, employment_yoy, employment_mean4, employment_std4,
  wages_lag1, wages_lag4, wages_qoq, wages_yoy, wages_mean4, wages_std4,
  avg_wkly_wage_lag1, avg_wkly_wage_lag4, avg_wkly_wage_qoq, avg_wkly_wage_yoy, avg_wkly_wage_mean4, avg_wkly_wage_std4,
  estabs_qoq_diff, employment_qoq_diff, wages_qoq_diff
FROM exploratory
