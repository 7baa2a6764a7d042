-- Staged loans: state cascade, sector, approval quarter and never-NULL mapping flags.
WITH r AS (
  SELECT
    NULLIF(trim(state_fips), '') AS given_state,
    NULLIF(trim(county_fips), '') AS county_fips,
    upper(NULLIF(trim(project_state), '')) AS project_state,
    upper(NULLIF(trim(borrower_state), '')) AS borrower_state,
    coalesce(NULLIF(trim(qcew_industry_code), ''), CASE WHEN substr(regexp_replace(coalesce(naics_code, ''), '[^0-9]', '', 'g'), 1, 2) IN ('44', '45') THEN '44_45' WHEN substr(regexp_replace(coalesce(naics_code, ''), '[^0-9]', '', 'g'), 1, 2) <> '' THEN substr(regexp_replace(coalesce(naics_code, ''), '[^0-9]', '', 'g'), 1, 2) END) AS qcew_industry_code,
    approval_date, gross_approval_amount, initial_approval_amount, current_approval_amount,
    NULLIF(trim(lender_name), '') AS lender_name, jobs_supported
  FROM raw_loans
  WHERE approval_date IS NOT NULL
), s AS (
  SELECT r.*, coalesce(r.given_state, substr(r.county_fips, 1, 2), p.state_fips, b.state_fips) AS state_fips
  FROM r
  LEFT JOIN dim_state_aliases p ON r.project_state = p.alias
  LEFT JOIN dim_state_aliases b ON r.borrower_state = b.alias
)
SELECT
  s.state_fips, st.state_abbr, st.state_name, s.county_fips, s.qcew_industry_code, sc.sector_code, sc.sector_name,
  CAST(year(s.approval_date) AS INTEGER) AS year,
  CAST(quarter(s.approval_date) AS INTEGER) AS quarter,
  CAST(year(s.approval_date) * 4 + quarter(s.approval_date) AS INTEGER) AS period_id,
  s.approval_date, s.gross_approval_amount, s.initial_approval_amount, s.current_approval_amount,
  s.lender_name, s.jobs_supported,
  s.state_fips IS NOT NULL AS has_state_fips,
  s.county_fips IS NOT NULL AS has_county_fips,
  coalesce(substr(s.county_fips, 1, 2) = s.state_fips, FALSE) AS county_state_fips_match,
  sc.sector_code IS NOT NULL AS has_sector_mapping
FROM s
LEFT JOIN dim_states st ON s.state_fips = st.state_fips
LEFT JOIN dim_sectors sc ON s.qcew_industry_code = sc.qcew_industry_code
