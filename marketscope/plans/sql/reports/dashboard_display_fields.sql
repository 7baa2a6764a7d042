-- reads: opportunity_mart
SELECT state_fips, county_fips, qcew_industry_code, year, quarter,
  coalesce(period_id = (SELECT max(period_id) FROM opportunity_mart), FALSE) AS is_latest_period,
  concat_ws(' - ', state_abbr, county_fips) AS county_display,
  concat_ws(' - ', qcew_industry_code, sector_name) AS sector_display,
  CASE WHEN coalesce(sba_loan_count, 0) = 0 THEN 'No SBA activity' ELSE 'SBA activity present' END AS sba_activity_status,
  CASE WHEN opportunity_tier IN ('Very High', 'High') THEN 'High priority' ELSE 'Lower priority' END AS priority_label,
  CASE WHEN sba_loans_per_100_establishments IS NOT NULL THEN CAST(round(sba_loans_per_100_establishments, 2) AS VARCHAR) || ' loans per 100 establishments' END AS penetration_label,
  final_opportunity_score
FROM opportunity_mart WHERE period_id = (SELECT max(period_id) FROM opportunity_mart)
