-- Staged panel: one row per raw row with period ordinal, monthly mean and dimension names.
SELECT
  substr(trim(r.area_fips), 1, 2) AS state_fips,
  st.state_abbr,
  st.state_name,
  trim(r.area_fips) AS county_fips,
  replace(trim(r.industry_code), '-', '_') AS qcew_industry_code,
  sc.sector_code,
  sc.sector_name,
  r.year,
  r.qtr AS quarter,
  r.year * 4 + r.qtr AS period_id,
  r.qtrly_estabs,
  CAST((CASE WHEN (3) = 0 THEN NULL ELSE CAST((CASE WHEN (((coalesce(month1_emplvl, 0) + coalesce(month2_emplvl, 0) + coalesce(month3_emplvl, 0))) < 0) <> ((3) < 0) THEN -1 ELSE 1 END) * ((abs(CAST((coalesce(month1_emplvl, 0) + coalesce(month2_emplvl, 0) + coalesce(month3_emplvl, 0)) AS HUGEINT)) * 200 + abs(CAST(3 AS HUGEINT))) // (2 * abs(CAST(3 AS HUGEINT)))) AS DOUBLE) / 100 END) AS DECIMAL(38,2)) AS avg_monthly_employment,
  r.total_qtrly_wages,
  r.avg_wkly_wage,
  r.oty_qtrly_estabs_pct_chg,
  r.oty_total_qtrly_wages_pct_chg
FROM raw_panel r
LEFT JOIN dim_states st ON substr(trim(r.area_fips), 1, 2) = st.state_fips
LEFT JOIN dim_sectors sc ON replace(trim(r.industry_code), '-', '_') = sc.qcew_industry_code
