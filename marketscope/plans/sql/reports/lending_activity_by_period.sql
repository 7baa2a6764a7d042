-- reads: lending_markets
SELECT period_id, year, quarter, count(*) AS rows, count(DISTINCT (state_fips, county_fips)) AS distinct_counties,
  CAST(sum(sba_loan_count) AS BIGINT) AS loans, CAST(sum(sba_gross_approval_amount) AS DECIMAL(38,2)) AS gross_approval_amount,
  CAST(sum(active_lender_count) AS BIGINT) AS summed_active_lenders, avg(lender_hhi_by_amount) AS mean_hhi_by_amount,
  avg(top_lender_share_by_amount) AS mean_top_share_by_amount
FROM lending_markets GROUP BY period_id, year, quarter
