-- reads: staged_loans
SELECT state_fips, county_fips, lender_name, period_id, lender_loans, lender_gross, county_loans, county_gross,
  share_by_count, share_by_amount,
  lag(period_id) OVER w AS previous_period_id,
  round(share_by_amount - lag(share_by_amount) OVER w, 4) AS share_by_amount_change
FROM (
  SELECT p.state_fips, p.county_fips, CAST(p.year * 4 + p.quarter AS INTEGER) AS period_id, p.lender_name, p.lender_loans, p.lender_gross,
    t.county_loans, t.county_gross,
    CASE WHEN t.county_loans = 0 THEN NULL ELSE CAST((CASE WHEN (p.lender_loans < 0) <> (t.county_loans < 0) THEN -1 ELSE 1 END)
      * ((abs(CAST(p.lender_loans AS HUGEINT)) * 20000 + abs(CAST(t.county_loans AS HUGEINT))) // (2 * abs(CAST(t.county_loans AS HUGEINT)))) AS DOUBLE) / 10000 END AS share_by_count,
    CASE WHEN t.county_gross = 0 THEN NULL ELSE CAST((CASE WHEN (p.lender_gross < 0) <> (t.county_gross < 0) THEN -1 ELSE 1 END)
      * ((abs(CAST(p.lender_gross * 100 AS HUGEINT)) * 20000 + abs(CAST(t.county_gross * 100 AS HUGEINT))) // (2 * abs(CAST(t.county_gross * 100 AS HUGEINT)))) AS DOUBLE) / 10000 END AS share_by_amount
  FROM (
    SELECT state_fips, county_fips, year, quarter, lender_name, count(*) AS lender_loans,
      CAST(sum(coalesce(gross_approval_amount, 0)) AS DECIMAL(38,2)) AS lender_gross
    FROM staged_loans
    WHERE has_state_fips AND has_county_fips AND county_state_fips_match AND has_sector_mapping
    GROUP BY ALL
  ) p
  JOIN (
    SELECT state_fips, county_fips, year, quarter, CAST(count(*) AS BIGINT) AS county_loans,
      CAST(sum(coalesce(gross_approval_amount, 0)) AS DECIMAL(38,2)) AS county_gross
    FROM staged_loans
    WHERE has_state_fips AND has_county_fips AND county_state_fips_match AND has_sector_mapping
    GROUP BY ALL
  ) t USING (state_fips, county_fips, year, quarter)
  WHERE p.lender_name IS NOT NULL
) s
WINDOW w AS (PARTITION BY state_fips, county_fips, lender_name ORDER BY period_id)
