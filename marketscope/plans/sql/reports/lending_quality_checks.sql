-- reads: lending_markets
SELECT 'sba' AS check_group, 'sba_lending_intermediate_row_count_positive' AS check_name, 'ERROR' AS severity, 'lending_markets' AS object_name, CASE WHEN rows > 0 THEN 'PASS' ELSE 'FAIL' END AS status, coalesce(CAST(rows AS VARCHAR), 'NULL') AS observed_value, '> 0' AS expected_value, 'Lending market table has rows' AS details, TIMESTAMP '2025-10-01 00:00:00' AS checked_at FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE state_fips IS NULL OR county_fips IS NULL OR qcew_industry_code IS NULL OR year IS NULL OR quarter IS NULL OR period_id IS NULL OR state_abbr IS NULL OR state_name IS NULL) AS null_keys, CAST(coalesce(sum(sba_loan_count), 0) AS BIGINT) AS total_loans, CAST(coalesce(sum(sba_gross_approval_amount), 0) AS DECIMAL(38,2)) AS total_gross, count(*) FILTER (WHERE sba_gross_approval_amount < 0) + count(*) FILTER (WHERE sba_initial_approval_amount < 0) + count(*) FILTER (WHERE sba_current_approval_amount < 0) AS neg_amounts, count(*) FILTER (WHERE sba_loan_count < 0) + count(*) FILTER (WHERE active_lender_count < 0) + count(*) FILTER (WHERE sba_jobs_supported < 0) AS neg_counts, count(*) FILTER (WHERE (lender_hhi_by_amount IS NOT NULL AND (lender_hhi_by_amount < 0 OR lender_hhi_by_amount > 1))) + count(*) FILTER (WHERE (lender_hhi_by_count IS NOT NULL AND (lender_hhi_by_count < 0 OR lender_hhi_by_count > 1))) AS bad_hhi, count(*) FILTER (WHERE (top_lender_share_by_count IS NOT NULL AND (top_lender_share_by_count < 0 OR top_lender_share_by_count > 1))) + count(*) FILTER (WHERE (top_lender_share_by_amount IS NOT NULL AND (top_lender_share_by_amount < 0 OR top_lender_share_by_amount > 1))) AS bad_shares, count(DISTINCT state_fips) AS states, count(DISTINCT qcew_industry_code) AS sectors FROM lending_markets) s
UNION ALL
SELECT 'sba' AS check_group, 'sba_key_fields_not_null' AS check_name, 'ERROR' AS severity, 'lending_markets' AS object_name, CASE WHEN null_keys = 0 THEN 'PASS' ELSE 'FAIL' END AS status, coalesce(CAST(null_keys AS VARCHAR), 'NULL') AS observed_value, '0' AS expected_value, 'Rows with a NULL key field' AS details, TIMESTAMP '2025-10-01 00:00:00' AS checked_at FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE state_fips IS NULL OR county_fips IS NULL OR qcew_industry_code IS NULL OR year IS NULL OR quarter IS NULL OR period_id IS NULL OR state_abbr IS NULL OR state_name IS NULL) AS null_keys, CAST(coalesce(sum(sba_loan_count), 0) AS BIGINT) AS total_loans, CAST(coalesce(sum(sba_gross_approval_amount), 0) AS DECIMAL(38,2)) AS total_gross, count(*) FILTER (WHERE sba_gross_approval_amount < 0) + count(*) FILTER (WHERE sba_initial_approval_amount < 0) + count(*) FILTER (WHERE sba_current_approval_amount < 0) AS neg_amounts, count(*) FILTER (WHERE sba_loan_count < 0) + count(*) FILTER (WHERE active_lender_count < 0) + count(*) FILTER (WHERE sba_jobs_supported < 0) AS neg_counts, count(*) FILTER (WHERE (lender_hhi_by_amount IS NOT NULL AND (lender_hhi_by_amount < 0 OR lender_hhi_by_amount > 1))) + count(*) FILTER (WHERE (lender_hhi_by_count IS NOT NULL AND (lender_hhi_by_count < 0 OR lender_hhi_by_count > 1))) AS bad_hhi, count(*) FILTER (WHERE (top_lender_share_by_count IS NOT NULL AND (top_lender_share_by_count < 0 OR top_lender_share_by_count > 1))) + count(*) FILTER (WHERE (top_lender_share_by_amount IS NOT NULL AND (top_lender_share_by_amount < 0 OR top_lender_share_by_amount > 1))) AS bad_shares, count(DISTINCT state_fips) AS states, count(DISTINCT qcew_industry_code) AS sectors FROM lending_markets) s
UNION ALL
SELECT 'sba' AS check_group, 'sba_unique_county_industry_quarter_key' AS check_name, 'ERROR' AS severity, 'lending_markets' AS object_name, CASE WHEN duplicate_keys = 0 THEN 'PASS' ELSE 'FAIL' END AS status, coalesce(CAST(duplicate_keys AS VARCHAR), 'NULL') AS observed_value, '0' AS expected_value, 'Market keys occurring more than once' AS details, TIMESTAMP '2025-10-01 00:00:00' AS checked_at FROM (SELECT count(*) AS duplicate_keys FROM (SELECT 1 FROM lending_markets GROUP BY state_fips, county_fips, qcew_industry_code, year, quarter HAVING count(*) > 1) d) s
UNION ALL
SELECT 'sba' AS check_group, 'sba_loan_count_positive_total' AS check_name, 'ERROR' AS severity, 'lending_markets' AS object_name, CASE WHEN total_loans > 0 THEN 'PASS' ELSE 'FAIL' END AS status, coalesce(CAST(total_loans AS VARCHAR), 'NULL') AS observed_value, '> 0' AS expected_value, 'Total loans over all markets' AS details, TIMESTAMP '2025-10-01 00:00:00' AS checked_at FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE state_fips IS NULL OR county_fips IS NULL OR qcew_industry_code IS NULL OR year IS NULL OR quarter IS NULL OR period_id IS NULL OR state_abbr IS NULL OR state_name IS NULL) AS null_keys, CAST(coalesce(sum(sba_loan_count), 0) AS BIGINT) AS total_loans, CAST(coalesce(sum(sba_gross_approval_amount), 0) AS DECIMAL(38,2)) AS total_gross, count(*) FILTER (WHERE sba_gross_approval_amount < 0) + count(*) FILTER (WHERE sba_initial_approval_amount < 0) + count(*) FILTER (WHERE sba_current_approval_amount < 0) AS neg_amounts, count(*) FILTER (WHERE sba_loan_count < 0) + count(*) FILTER (WHERE active_lender_count < 0) + count(*) FILTER (WHERE sba_jobs_supported < 0) AS neg_counts, count(*) FILTER (WHERE (lender_hhi_by_amount IS NOT NULL AND (lender_hhi_by_amount < 0 OR lender_hhi_by_amount > 1))) + count(*) FILTER (WHERE (lender_hhi_by_count IS NOT NULL AND (lender_hhi_by_count < 0 OR lender_hhi_by_count > 1))) AS bad_hhi, count(*) FILTER (WHERE (top_lender_share_by_count IS NOT NULL AND (top_lender_share_by_count < 0 OR top_lender_share_by_count > 1))) + count(*) FILTER (WHERE (top_lender_share_by_amount IS NOT NULL AND (top_lender_share_by_amount < 0 OR top_lender_share_by_amount > 1))) AS bad_shares, count(DISTINCT state_fips) AS states, count(DISTINCT qcew_industry_code) AS sectors FROM lending_markets) s
UNION ALL
SELECT 'sba' AS check_group, 'sba_gross_approval_amount_positive_total' AS check_name, 'ERROR' AS severity, 'lending_markets' AS object_name, CASE WHEN total_gross > 0 THEN 'PASS' ELSE 'FAIL' END AS status, coalesce(CAST(total_gross AS VARCHAR), 'NULL') AS observed_value, '> 0' AS expected_value, 'Total gross approval over all markets' AS details, TIMESTAMP '2025-10-01 00:00:00' AS checked_at FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE state_fips IS NULL OR county_fips IS NULL OR qcew_industry_code IS NULL OR year IS NULL OR quarter IS NULL OR period_id IS NULL OR state_abbr IS NULL OR state_name IS NULL) AS null_keys, CAST(coalesce(sum(sba_loan_count), 0) AS BIGINT) AS total_loans, CAST(coalesce(sum(sba_gross_approval_amount), 0) AS DECIMAL(38,2)) AS total_gross, count(*) FILTER (WHERE sba_gross_approval_amount < 0) + count(*) FILTER (WHERE sba_initial_approval_amount < 0) + count(*) FILTER (WHERE sba_current_approval_amount < 0) AS neg_amounts, count(*) FILTER (WHERE sba_loan_count < 0) + count(*) FILTER (WHERE active_lender_count < 0) + count(*) FILTER (WHERE sba_jobs_supported < 0) AS neg_counts, count(*) FILTER (WHERE (lender_hhi_by_amount IS NOT NULL AND (lender_hhi_by_amount < 0 OR lender_hhi_by_amount > 1))) + count(*) FILTER (WHERE (lender_hhi_by_count IS NOT NULL AND (lender_hhi_by_count < 0 OR lender_hhi_by_count > 1))) AS bad_hhi, count(*) FILTER (WHERE (top_lender_share_by_count IS NOT NULL AND (top_lender_share_by_count < 0 OR top_lender_share_by_count > 1))) + count(*) FILTER (WHERE (top_lender_share_by_amount IS NOT NULL AND (top_lender_share_by_amount < 0 OR top_lender_share_by_amount > 1))) AS bad_shares, count(DISTINCT state_fips) AS states, count(DISTINCT qcew_industry_code) AS sectors FROM lending_markets) s
UNION ALL
SELECT 'sba' AS check_group, 'sba_amounts_non_negative' AS check_name, 'ERROR' AS severity, 'lending_markets' AS object_name, CASE WHEN neg_amounts = 0 THEN 'PASS' ELSE 'FAIL' END AS status, coalesce(CAST(neg_amounts AS VARCHAR), 'NULL') AS observed_value, '0' AS expected_value, 'Negative gross, initial and current amounts, added per column' AS details, TIMESTAMP '2025-10-01 00:00:00' AS checked_at FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE state_fips IS NULL OR county_fips IS NULL OR qcew_industry_code IS NULL OR year IS NULL OR quarter IS NULL OR period_id IS NULL OR state_abbr IS NULL OR state_name IS NULL) AS null_keys, CAST(coalesce(sum(sba_loan_count), 0) AS BIGINT) AS total_loans, CAST(coalesce(sum(sba_gross_approval_amount), 0) AS DECIMAL(38,2)) AS total_gross, count(*) FILTER (WHERE sba_gross_approval_amount < 0) + count(*) FILTER (WHERE sba_initial_approval_amount < 0) + count(*) FILTER (WHERE sba_current_approval_amount < 0) AS neg_amounts, count(*) FILTER (WHERE sba_loan_count < 0) + count(*) FILTER (WHERE active_lender_count < 0) + count(*) FILTER (WHERE sba_jobs_supported < 0) AS neg_counts, count(*) FILTER (WHERE (lender_hhi_by_amount IS NOT NULL AND (lender_hhi_by_amount < 0 OR lender_hhi_by_amount > 1))) + count(*) FILTER (WHERE (lender_hhi_by_count IS NOT NULL AND (lender_hhi_by_count < 0 OR lender_hhi_by_count > 1))) AS bad_hhi, count(*) FILTER (WHERE (top_lender_share_by_count IS NOT NULL AND (top_lender_share_by_count < 0 OR top_lender_share_by_count > 1))) + count(*) FILTER (WHERE (top_lender_share_by_amount IS NOT NULL AND (top_lender_share_by_amount < 0 OR top_lender_share_by_amount > 1))) AS bad_shares, count(DISTINCT state_fips) AS states, count(DISTINCT qcew_industry_code) AS sectors FROM lending_markets) s
UNION ALL
SELECT 'sba' AS check_group, 'sba_counts_non_negative' AS check_name, 'ERROR' AS severity, 'lending_markets' AS object_name, CASE WHEN neg_counts = 0 THEN 'PASS' ELSE 'FAIL' END AS status, coalesce(CAST(neg_counts AS VARCHAR), 'NULL') AS observed_value, '0' AS expected_value, 'Negative loan, lender and job counts, added per column' AS details, TIMESTAMP '2025-10-01 00:00:00' AS checked_at FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE state_fips IS NULL OR county_fips IS NULL OR qcew_industry_code IS NULL OR year IS NULL OR quarter IS NULL OR period_id IS NULL OR state_abbr IS NULL OR state_name IS NULL) AS null_keys, CAST(coalesce(sum(sba_loan_count), 0) AS BIGINT) AS total_loans, CAST(coalesce(sum(sba_gross_approval_amount), 0) AS DECIMAL(38,2)) AS total_gross, count(*) FILTER (WHERE sba_gross_approval_amount < 0) + count(*) FILTER (WHERE sba_initial_approval_amount < 0) + count(*) FILTER (WHERE sba_current_approval_amount < 0) AS neg_amounts, count(*) FILTER (WHERE sba_loan_count < 0) + count(*) FILTER (WHERE active_lender_count < 0) + count(*) FILTER (WHERE sba_jobs_supported < 0) AS neg_counts, count(*) FILTER (WHERE (lender_hhi_by_amount IS NOT NULL AND (lender_hhi_by_amount < 0 OR lender_hhi_by_amount > 1))) + count(*) FILTER (WHERE (lender_hhi_by_count IS NOT NULL AND (lender_hhi_by_count < 0 OR lender_hhi_by_count > 1))) AS bad_hhi, count(*) FILTER (WHERE (top_lender_share_by_count IS NOT NULL AND (top_lender_share_by_count < 0 OR top_lender_share_by_count > 1))) + count(*) FILTER (WHERE (top_lender_share_by_amount IS NOT NULL AND (top_lender_share_by_amount < 0 OR top_lender_share_by_amount > 1))) AS bad_shares, count(DISTINCT state_fips) AS states, count(DISTINCT qcew_industry_code) AS sectors FROM lending_markets) s
UNION ALL
SELECT 'sba' AS check_group, 'sba_lender_hhi_between_0_and_1' AS check_name, 'ERROR' AS severity, 'lending_markets' AS object_name, CASE WHEN bad_hhi = 0 THEN 'PASS' ELSE 'FAIL' END AS status, coalesce(CAST(bad_hhi AS VARCHAR), 'NULL') AS observed_value, '0' AS expected_value, 'HHI values outside 0-1, added per column' AS details, TIMESTAMP '2025-10-01 00:00:00' AS checked_at FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE state_fips IS NULL OR county_fips IS NULL OR qcew_industry_code IS NULL OR year IS NULL OR quarter IS NULL OR period_id IS NULL OR state_abbr IS NULL OR state_name IS NULL) AS null_keys, CAST(coalesce(sum(sba_loan_count), 0) AS BIGINT) AS total_loans, CAST(coalesce(sum(sba_gross_approval_amount), 0) AS DECIMAL(38,2)) AS total_gross, count(*) FILTER (WHERE sba_gross_approval_amount < 0) + count(*) FILTER (WHERE sba_initial_approval_amount < 0) + count(*) FILTER (WHERE sba_current_approval_amount < 0) AS neg_amounts, count(*) FILTER (WHERE sba_loan_count < 0) + count(*) FILTER (WHERE active_lender_count < 0) + count(*) FILTER (WHERE sba_jobs_supported < 0) AS neg_counts, count(*) FILTER (WHERE (lender_hhi_by_amount IS NOT NULL AND (lender_hhi_by_amount < 0 OR lender_hhi_by_amount > 1))) + count(*) FILTER (WHERE (lender_hhi_by_count IS NOT NULL AND (lender_hhi_by_count < 0 OR lender_hhi_by_count > 1))) AS bad_hhi, count(*) FILTER (WHERE (top_lender_share_by_count IS NOT NULL AND (top_lender_share_by_count < 0 OR top_lender_share_by_count > 1))) + count(*) FILTER (WHERE (top_lender_share_by_amount IS NOT NULL AND (top_lender_share_by_amount < 0 OR top_lender_share_by_amount > 1))) AS bad_shares, count(DISTINCT state_fips) AS states, count(DISTINCT qcew_industry_code) AS sectors FROM lending_markets) s
UNION ALL
SELECT 'sba' AS check_group, 'sba_top_lender_shares_between_0_and_1' AS check_name, 'ERROR' AS severity, 'lending_markets' AS object_name, CASE WHEN bad_shares = 0 THEN 'PASS' ELSE 'FAIL' END AS status, coalesce(CAST(bad_shares AS VARCHAR), 'NULL') AS observed_value, '0' AS expected_value, 'Top-lender shares outside 0-1, added per column' AS details, TIMESTAMP '2025-10-01 00:00:00' AS checked_at FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE state_fips IS NULL OR county_fips IS NULL OR qcew_industry_code IS NULL OR year IS NULL OR quarter IS NULL OR period_id IS NULL OR state_abbr IS NULL OR state_name IS NULL) AS null_keys, CAST(coalesce(sum(sba_loan_count), 0) AS BIGINT) AS total_loans, CAST(coalesce(sum(sba_gross_approval_amount), 0) AS DECIMAL(38,2)) AS total_gross, count(*) FILTER (WHERE sba_gross_approval_amount < 0) + count(*) FILTER (WHERE sba_initial_approval_amount < 0) + count(*) FILTER (WHERE sba_current_approval_amount < 0) AS neg_amounts, count(*) FILTER (WHERE sba_loan_count < 0) + count(*) FILTER (WHERE active_lender_count < 0) + count(*) FILTER (WHERE sba_jobs_supported < 0) AS neg_counts, count(*) FILTER (WHERE (lender_hhi_by_amount IS NOT NULL AND (lender_hhi_by_amount < 0 OR lender_hhi_by_amount > 1))) + count(*) FILTER (WHERE (lender_hhi_by_count IS NOT NULL AND (lender_hhi_by_count < 0 OR lender_hhi_by_count > 1))) AS bad_hhi, count(*) FILTER (WHERE (top_lender_share_by_count IS NOT NULL AND (top_lender_share_by_count < 0 OR top_lender_share_by_count > 1))) + count(*) FILTER (WHERE (top_lender_share_by_amount IS NOT NULL AND (top_lender_share_by_amount < 0 OR top_lender_share_by_amount > 1))) AS bad_shares, count(DISTINCT state_fips) AS states, count(DISTINCT qcew_industry_code) AS sectors FROM lending_markets) s
UNION ALL
SELECT 'sba' AS check_group, 'sba_state_coverage_national' AS check_name, 'WARN' AS severity, 'lending_markets' AS object_name, CASE WHEN states >= 50 THEN 'PASS' ELSE 'FAIL' END AS status, coalesce(CAST(states AS VARCHAR), 'NULL') AS observed_value, '>= 50' AS expected_value, 'Distinct states over all periods' AS details, TIMESTAMP '2025-10-01 00:00:00' AS checked_at FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE state_fips IS NULL OR county_fips IS NULL OR qcew_industry_code IS NULL OR year IS NULL OR quarter IS NULL OR period_id IS NULL OR state_abbr IS NULL OR state_name IS NULL) AS null_keys, CAST(coalesce(sum(sba_loan_count), 0) AS BIGINT) AS total_loans, CAST(coalesce(sum(sba_gross_approval_amount), 0) AS DECIMAL(38,2)) AS total_gross, count(*) FILTER (WHERE sba_gross_approval_amount < 0) + count(*) FILTER (WHERE sba_initial_approval_amount < 0) + count(*) FILTER (WHERE sba_current_approval_amount < 0) AS neg_amounts, count(*) FILTER (WHERE sba_loan_count < 0) + count(*) FILTER (WHERE active_lender_count < 0) + count(*) FILTER (WHERE sba_jobs_supported < 0) AS neg_counts, count(*) FILTER (WHERE (lender_hhi_by_amount IS NOT NULL AND (lender_hhi_by_amount < 0 OR lender_hhi_by_amount > 1))) + count(*) FILTER (WHERE (lender_hhi_by_count IS NOT NULL AND (lender_hhi_by_count < 0 OR lender_hhi_by_count > 1))) AS bad_hhi, count(*) FILTER (WHERE (top_lender_share_by_count IS NOT NULL AND (top_lender_share_by_count < 0 OR top_lender_share_by_count > 1))) + count(*) FILTER (WHERE (top_lender_share_by_amount IS NOT NULL AND (top_lender_share_by_amount < 0 OR top_lender_share_by_amount > 1))) AS bad_shares, count(DISTINCT state_fips) AS states, count(DISTINCT qcew_industry_code) AS sectors FROM lending_markets) s
UNION ALL
SELECT 'sba' AS check_group, 'sba_target_sector_coverage' AS check_name, 'WARN' AS severity, 'lending_markets' AS object_name, CASE WHEN sectors >= 6 THEN 'PASS' ELSE 'FAIL' END AS status, coalesce(CAST(sectors AS VARCHAR), 'NULL') AS observed_value, '>= 6' AS expected_value, 'Distinct sectors over all periods' AS details, TIMESTAMP '2025-10-01 00:00:00' AS checked_at FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE state_fips IS NULL OR county_fips IS NULL OR qcew_industry_code IS NULL OR year IS NULL OR quarter IS NULL OR period_id IS NULL OR state_abbr IS NULL OR state_name IS NULL) AS null_keys, CAST(coalesce(sum(sba_loan_count), 0) AS BIGINT) AS total_loans, CAST(coalesce(sum(sba_gross_approval_amount), 0) AS DECIMAL(38,2)) AS total_gross, count(*) FILTER (WHERE sba_gross_approval_amount < 0) + count(*) FILTER (WHERE sba_initial_approval_amount < 0) + count(*) FILTER (WHERE sba_current_approval_amount < 0) AS neg_amounts, count(*) FILTER (WHERE sba_loan_count < 0) + count(*) FILTER (WHERE active_lender_count < 0) + count(*) FILTER (WHERE sba_jobs_supported < 0) AS neg_counts, count(*) FILTER (WHERE (lender_hhi_by_amount IS NOT NULL AND (lender_hhi_by_amount < 0 OR lender_hhi_by_amount > 1))) + count(*) FILTER (WHERE (lender_hhi_by_count IS NOT NULL AND (lender_hhi_by_count < 0 OR lender_hhi_by_count > 1))) AS bad_hhi, count(*) FILTER (WHERE (top_lender_share_by_count IS NOT NULL AND (top_lender_share_by_count < 0 OR top_lender_share_by_count > 1))) + count(*) FILTER (WHERE (top_lender_share_by_amount IS NOT NULL AND (top_lender_share_by_amount < 0 OR top_lender_share_by_amount > 1))) AS bad_shares, count(DISTINCT state_fips) AS states, count(DISTINCT qcew_industry_code) AS sectors FROM lending_markets) s
