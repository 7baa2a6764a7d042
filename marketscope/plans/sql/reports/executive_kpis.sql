-- reads: opportunity_mart
SELECT l.year, l.quarter, l.states, l.counties, l.markets, l.high_priority, l.mean_final_score, w.latest_approval, w.scoring_version
FROM (
  SELECT max(year) AS year, max(quarter) AS quarter, count(DISTINCT state_fips) AS states,
    count(DISTINCT (state_fips, county_fips)) AS counties, count(*) AS markets,
    count(*) FILTER (WHERE opportunity_tier IN ('Very High', 'High')) AS high_priority,
    avg(final_opportunity_score) AS mean_final_score
  FROM opportunity_mart WHERE period_id = (SELECT max(period_id) FROM opportunity_mart)
) l, (
  SELECT max(latest_approval_date) AS latest_approval,
    CASE WHEN count(DISTINCT scoring_version) = 1 THEN min(scoring_version) END AS scoring_version
  FROM opportunity_mart
) w
