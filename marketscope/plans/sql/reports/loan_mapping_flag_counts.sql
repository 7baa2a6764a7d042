-- reads: staged_loans
SELECT has_state_fips, has_county_fips, county_state_fips_match, has_sector_mapping, count(*) AS loan_count,
  count(*) / sum(count(*)) OVER () AS share
FROM staged_loans GROUP BY ALL
