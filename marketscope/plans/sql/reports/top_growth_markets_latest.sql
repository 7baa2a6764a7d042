-- reads: growth_scores
SELECT CAST(row_number() OVER (ORDER BY expected_growth_score DESC NULLS LAST, ongoing_growth_score DESC NULLS LAST, state_fips, county_fips, qcew_industry_code) AS INTEGER) AS rank_no,
  state_fips, county_fips, qcew_industry_code, period_id, qtrly_estabs, expected_growth_score, ongoing_growth_score,
  expected_growth_tier, ongoing_growth_tier
FROM growth_scores WHERE period_id = (SELECT max(period_id) FROM growth_scores)
ORDER BY rank_no LIMIT 25
