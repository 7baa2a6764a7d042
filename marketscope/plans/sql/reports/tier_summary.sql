-- reads: opportunity_mart
SELECT opportunity_tier, count(*) AS rows, avg(final_opportunity_score) AS mean_final, avg(ongoing_growth_score) AS mean_ongoing,
  avg(expected_growth_score) AS mean_expected, avg(underserved_score) AS mean_underserved,
  avg(sba_loans_per_100_establishments) AS mean_loans_per_100_estabs, avg(sba_dollars_per_establishment) AS mean_dollars_per_estab
FROM opportunity_mart GROUP BY opportunity_tier
