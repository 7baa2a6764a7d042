-- reads: opportunity_mart
SELECT scoring_version, state_fips, state_abbr, state_name, county_fips, qcew_industry_code, sector_name, year, quarter, period_id,
  qtrly_estabs, avg_monthly_employment, total_qtrly_wages, ongoing_growth_score, expected_growth_score, sba_loan_count,
  sba_gross_approval_amount, active_lender_count, lender_hhi_by_amount, lender_concentration_tier, final_opportunity_score,
  opportunity_tier, recommendation
FROM opportunity_mart
