-- reads: opportunity_mart
SELECT row_number() OVER (ORDER BY final_opportunity_score DESC NULLS LAST, sba_gross_approval_amount DESC NULLS LAST, state_fips, county_fips, qcew_industry_code) AS row_no,
  state_abbr, county_fips, sector_name, final_opportunity_score, opportunity_tier, underserved_score, lending_penetration_score,
  sba_loan_count, sba_gross_approval_amount, top_lender_name, lender_concentration_tier
FROM opportunity_mart WHERE period_id = (SELECT max(period_id) FROM opportunity_mart)
