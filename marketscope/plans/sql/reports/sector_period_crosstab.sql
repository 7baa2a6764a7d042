-- reads: staged_panel
SELECT qcew_industry_code, period_id, count(DISTINCT (state_fips, county_fips)) AS counties,
  CAST(coalesce(sum(qtrly_estabs), 0) AS BIGINT) AS establishments,
  CAST(median(oty_qtrly_estabs_pct_chg) AS DOUBLE) AS median_source_yoy
FROM staged_panel WHERE sector_code IS NOT NULL
GROUP BY qcew_industry_code, period_id
