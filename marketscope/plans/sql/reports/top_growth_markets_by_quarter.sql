-- reads: growth_scores
SELECT CAST(row_number() OVER (ORDER BY year, quarter, ongoing_growth_score DESC NULLS LAST, state_fips, county_fips, qcew_industry_code) AS INTEGER) AS rank_no,
  year, quarter, state_fips, county_fips, qcew_industry_code, ongoing_growth_score, expected_growth_score
FROM growth_scores ORDER BY rank_no LIMIT 25
