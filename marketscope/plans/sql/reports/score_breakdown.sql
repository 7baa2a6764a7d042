-- reads: opportunity_mart
SELECT u.component, u.score FROM (
  SELECT * FROM opportunity_mart
  WHERE period_id = (SELECT max(period_id) FROM opportunity_mart)
  ORDER BY final_opportunity_score DESC NULLS LAST, state_fips, county_fips, qcew_industry_code LIMIT 1
) m,
LATERAL (VALUES ('ongoing_growth_score', m.ongoing_growth_score), ('expected_growth_score', m.expected_growth_score),
  ('underserved_score', m.underserved_score), ('low_lending_penetration_score', m.low_lending_penetration_score)) u(component, score)
