-- reads: lending_markets
SELECT top_lender_name, count(*) AS markets_led, CAST(sum(top_lender_loan_count) AS BIGINT) AS loans,
  CAST(sum(top_lender_gross_approval_amount) AS DECIMAL(38,2)) AS gross_approval_amount,
  count(DISTINCT state_fips) AS state_count, count(DISTINCT (state_fips, county_fips)) AS county_count,
  count(DISTINCT qcew_industry_code) AS sector_count
FROM lending_markets WHERE top_lender_name IS NOT NULL
GROUP BY top_lender_name ORDER BY gross_approval_amount DESC, top_lender_name LIMIT 25
