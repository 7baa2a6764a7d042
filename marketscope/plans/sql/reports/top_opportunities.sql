-- reads: opportunity_mart
SELECT CAST(row_number() OVER (ORDER BY final_opportunity_score DESC NULLS LAST, state_fips, county_fips, qcew_industry_code) AS INTEGER) AS rank_no,
  state_abbr, county_fips, sector_name, qcew_industry_code, year, quarter, qtrly_estabs, ongoing_growth_score,
  expected_growth_score, underserved_score, sba_loan_count, sba_gross_approval_amount, final_opportunity_score, opportunity_tier
FROM opportunity_mart
WHERE period_id = (SELECT max(period_id) FROM opportunity_mart)
ORDER BY final_opportunity_score DESC NULLS LAST, state_fips, county_fips, qcew_industry_code
LIMIT 25
