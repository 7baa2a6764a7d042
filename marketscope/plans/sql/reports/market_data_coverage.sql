-- reads: raw_panel, staged_loans
SELECT m.*, coalesce(l.n, 0) AS sector_loans, l.placed AS placed_loan_share
FROM (
  SELECT substr(area_fips, 1, 2) AS state_fips, area_fips AS county_fips, qcew_industry_code,
    CAST((SELECT max(year * 4 + qtr) - min(year * 4 + qtr) + 1 FROM raw_panel) AS INTEGER) AS quarters_expected,
    CAST(count(*) AS INTEGER) AS quarters_observed, CAST(count(*) FILTER (hidden) AS INTEGER) AS quarters_suppressed,
    CAST(count(*) FILTER (p - before > 1) AS INTEGER) AS changes_over_gap,
    max(p) = (SELECT max(year * 4 + qtr) FROM raw_panel) AS in_latest_quarter
  FROM (
    SELECT *, lag(p) OVER (PARTITION BY area_fips, qcew_industry_code ORDER BY p) AS before
    FROM (
      SELECT area_fips, industry_code AS qcew_industry_code, year * 4 + qtr AS p, coalesce(bool_or(disclosure_code = 'N'), FALSE) AS hidden
      FROM raw_panel WHERE year IS NOT NULL GROUP BY ALL
    )
  )
  GROUP BY area_fips, qcew_industry_code
) m
LEFT JOIN (
  SELECT state_fips, qcew_industry_code, count(*) AS n, avg(CASE WHEN has_county_fips AND county_state_fips_match THEN 1.0 ELSE 0.0 END) AS placed
  FROM staged_loans GROUP BY ALL
) l ON l.state_fips = m.state_fips AND l.qcew_industry_code = m.qcew_industry_code
