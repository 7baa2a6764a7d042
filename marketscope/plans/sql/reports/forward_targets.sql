-- reads: exploratory
SELECT state_fips, county_fips, qcew_industry_code, period_id, qtrly_estabs, estabs_next1, estabs_next4, next1_pct, next4_pct, next1_pct > 0 AS next1_positive FROM exploratory
