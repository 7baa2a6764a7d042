-- reads: staged_panel
SELECT state_fips, county_fips, qcew_industry_code, period_id,
  coalesce(qtrly_estabs < 10, FALSE) AS lt10, coalesce(qtrly_estabs < 5, FALSE) AS lt5, coalesce(qtrly_estabs = 0, FALSE) AS is_zero,
  oty_qtrly_estabs_pct_chg IS NULL AS yoy_missing, coalesce(abs(oty_qtrly_estabs_pct_chg) > 100, FALSE) AS yoy_extreme
FROM staged_panel
