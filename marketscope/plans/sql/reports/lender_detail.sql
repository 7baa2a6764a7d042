-- reads: opportunity_mart
SELECT state_fips, county_fips, qcew_industry_code, top_lender_name, top_lender_share_by_amount, lender_hhi_by_amount,
  lender_concentration_tier, active_lender_count, sba_loan_count, sba_gross_approval_amount, final_opportunity_score
FROM opportunity_mart WHERE period_id = (SELECT max(period_id) FROM opportunity_mart) AND sba_loan_count > 0
ORDER BY final_opportunity_score DESC NULLS LAST, sba_gross_approval_amount DESC NULLS LAST, state_fips, county_fips, qcew_industry_code
