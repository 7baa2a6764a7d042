-- reads: growth_scores
SELECT qcew_industry_code, count(*) AS rows, count(DISTINCT (state_fips, county_fips)) AS counties,
  CAST(sum(qtrly_estabs) AS BIGINT) AS establishments, CAST(sum(avg_monthly_employment) AS DECIMAL(38,2)) AS employment,
  CAST(sum(total_qtrly_wages) AS BIGINT) AS wages, avg(ongoing_growth_score) AS mean_ongoing, avg(expected_growth_score) AS mean_expected,
  count(*) FILTER (WHERE ongoing_growth_tier IN ('high', 'very_high')) AS high_ongoing,
  count(*) FILTER (WHERE expected_growth_tier IN ('high', 'very_high')) AS high_expected
FROM growth_scores WHERE period_id = (SELECT max(period_id) FROM growth_scores)
GROUP BY qcew_industry_code
