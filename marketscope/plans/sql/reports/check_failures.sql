-- reads: growth_scores, lending_markets, opportunity_mart
SELECT severity, check_group, check_name, object_name, observed_value, expected_value FROM (
SELECT 'qcew' AS check_group, 'qcew_growth_scores_row_count_positive' AS check_name, 'ERROR' AS severity, 'panel_growth_scores' AS object_name, CASE WHEN rows > 0 THEN 'PASS' ELSE 'FAIL' END AS status, coalesce(CAST(rows AS VARCHAR), 'NULL') AS observed_value, '> 0' AS expected_value, 'Growth score table has rows' AS details, TIMESTAMP '2025-10-01 00:00:00' AS checked_at FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE state_fips IS NULL OR county_fips IS NULL OR qcew_industry_code IS NULL OR year IS NULL OR quarter IS NULL OR period_id IS NULL OR state_abbr IS NULL OR state_name IS NULL) AS null_keys, count(*) FILTER (WHERE qtrly_estabs < 0) AS neg_estabs, count(*) FILTER (WHERE avg_monthly_employment < 0) AS neg_employment, count(*) FILTER (WHERE total_qtrly_wages < 0) AS neg_wages, count(*) FILTER (WHERE (ongoing_growth_score IS NOT NULL AND (ongoing_growth_score < 0 OR ongoing_growth_score > 100)) OR (expected_growth_score IS NOT NULL AND (expected_growth_score < 0 OR expected_growth_score > 100))) AS bad_scores FROM growth_scores) s
UNION ALL
SELECT 'qcew' AS check_group, 'qcew_key_fields_not_null' AS check_name, 'ERROR' AS severity, 'panel_growth_scores' AS object_name, CASE WHEN null_keys = 0 THEN 'PASS' ELSE 'FAIL' END AS status, coalesce(CAST(null_keys AS VARCHAR), 'NULL') AS observed_value, '0' AS expected_value, 'Rows with a NULL key field' AS details, TIMESTAMP '2025-10-01 00:00:00' AS checked_at FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE state_fips IS NULL OR county_fips IS NULL OR qcew_industry_code IS NULL OR year IS NULL OR quarter IS NULL OR period_id IS NULL OR state_abbr IS NULL OR state_name IS NULL) AS null_keys, count(*) FILTER (WHERE qtrly_estabs < 0) AS neg_estabs, count(*) FILTER (WHERE avg_monthly_employment < 0) AS neg_employment, count(*) FILTER (WHERE total_qtrly_wages < 0) AS neg_wages, count(*) FILTER (WHERE (ongoing_growth_score IS NOT NULL AND (ongoing_growth_score < 0 OR ongoing_growth_score > 100)) OR (expected_growth_score IS NOT NULL AND (expected_growth_score < 0 OR expected_growth_score > 100))) AS bad_scores FROM growth_scores) s
UNION ALL
SELECT 'qcew' AS check_group, 'qcew_establishments_non_negative' AS check_name, 'ERROR' AS severity, 'panel_growth_scores' AS object_name, CASE WHEN neg_estabs = 0 THEN 'PASS' ELSE 'FAIL' END AS status, coalesce(CAST(neg_estabs AS VARCHAR), 'NULL') AS observed_value, '0' AS expected_value, 'Rows with negative establishments' AS details, TIMESTAMP '2025-10-01 00:00:00' AS checked_at FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE state_fips IS NULL OR county_fips IS NULL OR qcew_industry_code IS NULL OR year IS NULL OR quarter IS NULL OR period_id IS NULL OR state_abbr IS NULL OR state_name IS NULL) AS null_keys, count(*) FILTER (WHERE qtrly_estabs < 0) AS neg_estabs, count(*) FILTER (WHERE avg_monthly_employment < 0) AS neg_employment, count(*) FILTER (WHERE total_qtrly_wages < 0) AS neg_wages, count(*) FILTER (WHERE (ongoing_growth_score IS NOT NULL AND (ongoing_growth_score < 0 OR ongoing_growth_score > 100)) OR (expected_growth_score IS NOT NULL AND (expected_growth_score < 0 OR expected_growth_score > 100))) AS bad_scores FROM growth_scores) s
UNION ALL
SELECT 'qcew' AS check_group, 'qcew_employment_non_negative' AS check_name, 'WARN' AS severity, 'panel_growth_scores' AS object_name, CASE WHEN neg_employment = 0 THEN 'PASS' ELSE 'FAIL' END AS status, coalesce(CAST(neg_employment AS VARCHAR), 'NULL') AS observed_value, '0' AS expected_value, 'Rows with negative employment' AS details, TIMESTAMP '2025-10-01 00:00:00' AS checked_at FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE state_fips IS NULL OR county_fips IS NULL OR qcew_industry_code IS NULL OR year IS NULL OR quarter IS NULL OR period_id IS NULL OR state_abbr IS NULL OR state_name IS NULL) AS null_keys, count(*) FILTER (WHERE qtrly_estabs < 0) AS neg_estabs, count(*) FILTER (WHERE avg_monthly_employment < 0) AS neg_employment, count(*) FILTER (WHERE total_qtrly_wages < 0) AS neg_wages, count(*) FILTER (WHERE (ongoing_growth_score IS NOT NULL AND (ongoing_growth_score < 0 OR ongoing_growth_score > 100)) OR (expected_growth_score IS NOT NULL AND (expected_growth_score < 0 OR expected_growth_score > 100))) AS bad_scores FROM growth_scores) s
UNION ALL
SELECT 'qcew' AS check_group, 'qcew_wages_non_negative' AS check_name, 'WARN' AS severity, 'panel_growth_scores' AS object_name, CASE WHEN neg_wages = 0 THEN 'PASS' ELSE 'FAIL' END AS status, coalesce(CAST(neg_wages AS VARCHAR), 'NULL') AS observed_value, '0' AS expected_value, 'Rows with negative wages' AS details, TIMESTAMP '2025-10-01 00:00:00' AS checked_at FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE state_fips IS NULL OR county_fips IS NULL OR qcew_industry_code IS NULL OR year IS NULL OR quarter IS NULL OR period_id IS NULL OR state_abbr IS NULL OR state_name IS NULL) AS null_keys, count(*) FILTER (WHERE qtrly_estabs < 0) AS neg_estabs, count(*) FILTER (WHERE avg_monthly_employment < 0) AS neg_employment, count(*) FILTER (WHERE total_qtrly_wages < 0) AS neg_wages, count(*) FILTER (WHERE (ongoing_growth_score IS NOT NULL AND (ongoing_growth_score < 0 OR ongoing_growth_score > 100)) OR (expected_growth_score IS NOT NULL AND (expected_growth_score < 0 OR expected_growth_score > 100))) AS bad_scores FROM growth_scores) s
UNION ALL
SELECT 'qcew' AS check_group, 'qcew_growth_scores_between_0_and_100' AS check_name, 'ERROR' AS severity, 'panel_growth_scores' AS object_name, CASE WHEN bad_scores = 0 THEN 'PASS' ELSE 'FAIL' END AS status, coalesce(CAST(bad_scores AS VARCHAR), 'NULL') AS observed_value, '0' AS expected_value, 'Rows with a growth score outside 0-100' AS details, TIMESTAMP '2025-10-01 00:00:00' AS checked_at FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE state_fips IS NULL OR county_fips IS NULL OR qcew_industry_code IS NULL OR year IS NULL OR quarter IS NULL OR period_id IS NULL OR state_abbr IS NULL OR state_name IS NULL) AS null_keys, count(*) FILTER (WHERE qtrly_estabs < 0) AS neg_estabs, count(*) FILTER (WHERE avg_monthly_employment < 0) AS neg_employment, count(*) FILTER (WHERE total_qtrly_wages < 0) AS neg_wages, count(*) FILTER (WHERE (ongoing_growth_score IS NOT NULL AND (ongoing_growth_score < 0 OR ongoing_growth_score > 100)) OR (expected_growth_score IS NOT NULL AND (expected_growth_score < 0 OR expected_growth_score > 100))) AS bad_scores FROM growth_scores) s
UNION ALL
SELECT 'qcew' AS check_group, 'qcew_unique_county_industry_quarter_key' AS check_name, 'ERROR' AS severity, 'panel_growth_scores' AS object_name, CASE WHEN duplicate_keys = 0 THEN 'PASS' ELSE 'FAIL' END AS status, coalesce(CAST(duplicate_keys AS VARCHAR), 'NULL') AS observed_value, '0' AS expected_value, 'Market keys occurring more than once' AS details, TIMESTAMP '2025-10-01 00:00:00' AS checked_at FROM (SELECT count(*) AS duplicate_keys FROM (SELECT 1 FROM growth_scores GROUP BY state_fips, county_fips, qcew_industry_code, year, quarter HAVING count(*) > 1) d) s
UNION ALL
SELECT 'qcew' AS check_group, 'qcew_latest_period_state_coverage' AS check_name, 'WARN' AS severity, 'panel_growth_scores' AS object_name, CASE WHEN states >= 50 THEN 'PASS' ELSE 'FAIL' END AS status, coalesce(CAST(states AS VARCHAR), 'NULL') AS observed_value, '>= 50' AS expected_value, 'Distinct states in the latest period' AS details, TIMESTAMP '2025-10-01 00:00:00' AS checked_at FROM (SELECT count(DISTINCT state_fips) AS states, count(DISTINCT (state_fips, county_fips)) AS counties, count(DISTINCT qcew_industry_code) AS sectors FROM growth_scores WHERE period_id = (SELECT max(period_id) FROM growth_scores)) s
UNION ALL
SELECT 'qcew' AS check_group, 'qcew_latest_period_county_coverage' AS check_name, 'WARN' AS severity, 'panel_growth_scores' AS object_name, CASE WHEN counties >= 2500 THEN 'PASS' ELSE 'FAIL' END AS status, coalesce(CAST(counties AS VARCHAR), 'NULL') AS observed_value, '>= 2500' AS expected_value, 'Distinct counties in the latest period' AS details, TIMESTAMP '2025-10-01 00:00:00' AS checked_at FROM (SELECT count(DISTINCT state_fips) AS states, count(DISTINCT (state_fips, county_fips)) AS counties, count(DISTINCT qcew_industry_code) AS sectors FROM growth_scores WHERE period_id = (SELECT max(period_id) FROM growth_scores)) s
UNION ALL
SELECT 'qcew' AS check_group, 'qcew_latest_period_target_sector_coverage' AS check_name, 'WARN' AS severity, 'panel_growth_scores' AS object_name, CASE WHEN sectors >= 6 THEN 'PASS' ELSE 'FAIL' END AS status, coalesce(CAST(sectors AS VARCHAR), 'NULL') AS observed_value, '>= 6' AS expected_value, 'Distinct sectors in the latest period' AS details, TIMESTAMP '2025-10-01 00:00:00' AS checked_at FROM (SELECT count(DISTINCT state_fips) AS states, count(DISTINCT (state_fips, county_fips)) AS counties, count(DISTINCT qcew_industry_code) AS sectors FROM growth_scores WHERE period_id = (SELECT max(period_id) FROM growth_scores)) s
UNION ALL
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
UNION ALL
SELECT 'opportunity_mart' AS check_group, 'opportunity_mart_row_count_positive' AS check_name, 'ERROR' AS severity, 'opportunity_mart' AS object_name, CASE WHEN rows > 0 THEN 'PASS' ELSE 'FAIL' END AS status, coalesce(CAST(rows AS VARCHAR), 'NULL') AS observed_value, '> 0' AS expected_value, 'Mart has rows' AS details, TIMESTAMP '2025-10-01 00:00:00' AS checked_at FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE scoring_version IS NULL OR state_fips IS NULL OR county_fips IS NULL OR qcew_industry_code IS NULL OR year IS NULL OR quarter IS NULL OR period_id IS NULL OR state_abbr IS NULL OR state_name IS NULL) AS null_keys, count(*) FILTER (WHERE (ongoing_growth_score IS NOT NULL AND (ongoing_growth_score < 0 OR ongoing_growth_score > 100)) OR (expected_growth_score IS NOT NULL AND (expected_growth_score < 0 OR expected_growth_score > 100)) OR (lending_penetration_score IS NOT NULL AND (lending_penetration_score < 0 OR lending_penetration_score > 100)) OR (low_lending_penetration_score IS NOT NULL AND (low_lending_penetration_score < 0 OR low_lending_penetration_score > 100)) OR (underserved_score IS NOT NULL AND (underserved_score < 0 OR underserved_score > 100)) OR (lender_fragmentation_score IS NOT NULL AND (lender_fragmentation_score < 0 OR lender_fragmentation_score > 100)) OR (lending_momentum_score IS NOT NULL AND (lending_momentum_score < 0 OR lending_momentum_score > 100)) OR (final_opportunity_score IS NOT NULL AND (final_opportunity_score < 0 OR final_opportunity_score > 100))) AS bad_scores, count(*) FILTER (WHERE opportunity_tier IS NOT NULL AND opportunity_tier NOT IN ('Very High', 'High', 'Moderate', 'Watchlist', 'Low')) AS bad_tiers, count(*) FILTER (WHERE recommendation IS NULL OR trim(recommendation) = '') AS missing_recommendations, count(*) FILTER (WHERE qtrly_estabs < 0) + count(*) FILTER (WHERE sba_loan_count < 0) + count(*) FILTER (WHERE sba_gross_approval_amount < 0) + count(*) FILTER (WHERE sba_loans_per_100_establishments < 0) + count(*) FILTER (WHERE sba_dollars_per_establishment < 0) AS neg_values, count(*) FILTER (WHERE sba_loan_count = 0) AS no_sba_rows FROM opportunity_mart) s
UNION ALL
SELECT 'opportunity_mart' AS check_group, 'opportunity_mart_preserves_qcew_base_rows' AS check_name, 'ERROR' AS severity, 'opportunity_mart' AS object_name, CASE WHEN rows = score_rows THEN 'PASS' ELSE 'FAIL' END AS status, coalesce(CAST(rows AS VARCHAR), 'NULL') AS observed_value, 'rows of panel_growth_scores' AS expected_value, 'Mart rows equal growth-score rows' AS details, TIMESTAMP '2025-10-01 00:00:00' AS checked_at FROM (SELECT (SELECT count(*) FROM opportunity_mart) AS rows, (SELECT count(*) FROM growth_scores) AS score_rows) s
UNION ALL
SELECT 'opportunity_mart' AS check_group, 'opportunity_mart_key_fields_not_null' AS check_name, 'ERROR' AS severity, 'opportunity_mart' AS object_name, CASE WHEN null_keys = 0 THEN 'PASS' ELSE 'FAIL' END AS status, coalesce(CAST(null_keys AS VARCHAR), 'NULL') AS observed_value, '0' AS expected_value, 'Rows with a NULL key field' AS details, TIMESTAMP '2025-10-01 00:00:00' AS checked_at FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE scoring_version IS NULL OR state_fips IS NULL OR county_fips IS NULL OR qcew_industry_code IS NULL OR year IS NULL OR quarter IS NULL OR period_id IS NULL OR state_abbr IS NULL OR state_name IS NULL) AS null_keys, count(*) FILTER (WHERE (ongoing_growth_score IS NOT NULL AND (ongoing_growth_score < 0 OR ongoing_growth_score > 100)) OR (expected_growth_score IS NOT NULL AND (expected_growth_score < 0 OR expected_growth_score > 100)) OR (lending_penetration_score IS NOT NULL AND (lending_penetration_score < 0 OR lending_penetration_score > 100)) OR (low_lending_penetration_score IS NOT NULL AND (low_lending_penetration_score < 0 OR low_lending_penetration_score > 100)) OR (underserved_score IS NOT NULL AND (underserved_score < 0 OR underserved_score > 100)) OR (lender_fragmentation_score IS NOT NULL AND (lender_fragmentation_score < 0 OR lender_fragmentation_score > 100)) OR (lending_momentum_score IS NOT NULL AND (lending_momentum_score < 0 OR lending_momentum_score > 100)) OR (final_opportunity_score IS NOT NULL AND (final_opportunity_score < 0 OR final_opportunity_score > 100))) AS bad_scores, count(*) FILTER (WHERE opportunity_tier IS NOT NULL AND opportunity_tier NOT IN ('Very High', 'High', 'Moderate', 'Watchlist', 'Low')) AS bad_tiers, count(*) FILTER (WHERE recommendation IS NULL OR trim(recommendation) = '') AS missing_recommendations, count(*) FILTER (WHERE qtrly_estabs < 0) + count(*) FILTER (WHERE sba_loan_count < 0) + count(*) FILTER (WHERE sba_gross_approval_amount < 0) + count(*) FILTER (WHERE sba_loans_per_100_establishments < 0) + count(*) FILTER (WHERE sba_dollars_per_establishment < 0) AS neg_values, count(*) FILTER (WHERE sba_loan_count = 0) AS no_sba_rows FROM opportunity_mart) s
UNION ALL
SELECT 'opportunity_mart' AS check_group, 'opportunity_mart_unique_scored_key' AS check_name, 'ERROR' AS severity, 'opportunity_mart' AS object_name, CASE WHEN duplicate_keys = 0 THEN 'PASS' ELSE 'FAIL' END AS status, coalesce(CAST(duplicate_keys AS VARCHAR), 'NULL') AS observed_value, '0' AS expected_value, 'Version and market keys occurring more than once' AS details, TIMESTAMP '2025-10-01 00:00:00' AS checked_at FROM (SELECT count(*) AS duplicate_keys FROM (SELECT 1 FROM opportunity_mart GROUP BY scoring_version, state_fips, county_fips, qcew_industry_code, year, quarter HAVING count(*) > 1) d) s
UNION ALL
SELECT 'opportunity_mart' AS check_group, 'opportunity_scores_between_0_and_100' AS check_name, 'ERROR' AS severity, 'opportunity_mart' AS object_name, CASE WHEN bad_scores = 0 THEN 'PASS' ELSE 'FAIL' END AS status, coalesce(CAST(bad_scores AS VARCHAR), 'NULL') AS observed_value, '0' AS expected_value, 'Rows with any of the eight scores outside 0-100' AS details, TIMESTAMP '2025-10-01 00:00:00' AS checked_at FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE scoring_version IS NULL OR state_fips IS NULL OR county_fips IS NULL OR qcew_industry_code IS NULL OR year IS NULL OR quarter IS NULL OR period_id IS NULL OR state_abbr IS NULL OR state_name IS NULL) AS null_keys, count(*) FILTER (WHERE (ongoing_growth_score IS NOT NULL AND (ongoing_growth_score < 0 OR ongoing_growth_score > 100)) OR (expected_growth_score IS NOT NULL AND (expected_growth_score < 0 OR expected_growth_score > 100)) OR (lending_penetration_score IS NOT NULL AND (lending_penetration_score < 0 OR lending_penetration_score > 100)) OR (low_lending_penetration_score IS NOT NULL AND (low_lending_penetration_score < 0 OR low_lending_penetration_score > 100)) OR (underserved_score IS NOT NULL AND (underserved_score < 0 OR underserved_score > 100)) OR (lender_fragmentation_score IS NOT NULL AND (lender_fragmentation_score < 0 OR lender_fragmentation_score > 100)) OR (lending_momentum_score IS NOT NULL AND (lending_momentum_score < 0 OR lending_momentum_score > 100)) OR (final_opportunity_score IS NOT NULL AND (final_opportunity_score < 0 OR final_opportunity_score > 100))) AS bad_scores, count(*) FILTER (WHERE opportunity_tier IS NOT NULL AND opportunity_tier NOT IN ('Very High', 'High', 'Moderate', 'Watchlist', 'Low')) AS bad_tiers, count(*) FILTER (WHERE recommendation IS NULL OR trim(recommendation) = '') AS missing_recommendations, count(*) FILTER (WHERE qtrly_estabs < 0) + count(*) FILTER (WHERE sba_loan_count < 0) + count(*) FILTER (WHERE sba_gross_approval_amount < 0) + count(*) FILTER (WHERE sba_loans_per_100_establishments < 0) + count(*) FILTER (WHERE sba_dollars_per_establishment < 0) AS neg_values, count(*) FILTER (WHERE sba_loan_count = 0) AS no_sba_rows FROM opportunity_mart) s
UNION ALL
SELECT 'opportunity_mart' AS check_group, 'opportunity_tier_valid_values' AS check_name, 'ERROR' AS severity, 'opportunity_mart' AS object_name, CASE WHEN bad_tiers = 0 THEN 'PASS' ELSE 'FAIL' END AS status, coalesce(CAST(bad_tiers AS VARCHAR), 'NULL') AS observed_value, '0' AS expected_value, 'Rows with an unknown opportunity tier' AS details, TIMESTAMP '2025-10-01 00:00:00' AS checked_at FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE scoring_version IS NULL OR state_fips IS NULL OR county_fips IS NULL OR qcew_industry_code IS NULL OR year IS NULL OR quarter IS NULL OR period_id IS NULL OR state_abbr IS NULL OR state_name IS NULL) AS null_keys, count(*) FILTER (WHERE (ongoing_growth_score IS NOT NULL AND (ongoing_growth_score < 0 OR ongoing_growth_score > 100)) OR (expected_growth_score IS NOT NULL AND (expected_growth_score < 0 OR expected_growth_score > 100)) OR (lending_penetration_score IS NOT NULL AND (lending_penetration_score < 0 OR lending_penetration_score > 100)) OR (low_lending_penetration_score IS NOT NULL AND (low_lending_penetration_score < 0 OR low_lending_penetration_score > 100)) OR (underserved_score IS NOT NULL AND (underserved_score < 0 OR underserved_score > 100)) OR (lender_fragmentation_score IS NOT NULL AND (lender_fragmentation_score < 0 OR lender_fragmentation_score > 100)) OR (lending_momentum_score IS NOT NULL AND (lending_momentum_score < 0 OR lending_momentum_score > 100)) OR (final_opportunity_score IS NOT NULL AND (final_opportunity_score < 0 OR final_opportunity_score > 100))) AS bad_scores, count(*) FILTER (WHERE opportunity_tier IS NOT NULL AND opportunity_tier NOT IN ('Very High', 'High', 'Moderate', 'Watchlist', 'Low')) AS bad_tiers, count(*) FILTER (WHERE recommendation IS NULL OR trim(recommendation) = '') AS missing_recommendations, count(*) FILTER (WHERE qtrly_estabs < 0) + count(*) FILTER (WHERE sba_loan_count < 0) + count(*) FILTER (WHERE sba_gross_approval_amount < 0) + count(*) FILTER (WHERE sba_loans_per_100_establishments < 0) + count(*) FILTER (WHERE sba_dollars_per_establishment < 0) AS neg_values, count(*) FILTER (WHERE sba_loan_count = 0) AS no_sba_rows FROM opportunity_mart) s
UNION ALL
SELECT 'opportunity_mart' AS check_group, 'opportunity_recommendation_present' AS check_name, 'WARN' AS severity, 'opportunity_mart' AS object_name, CASE WHEN missing_recommendations = 0 THEN 'PASS' ELSE 'FAIL' END AS status, coalesce(CAST(missing_recommendations AS VARCHAR), 'NULL') AS observed_value, '0' AS expected_value, 'Rows with a NULL or blank recommendation' AS details, TIMESTAMP '2025-10-01 00:00:00' AS checked_at FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE scoring_version IS NULL OR state_fips IS NULL OR county_fips IS NULL OR qcew_industry_code IS NULL OR year IS NULL OR quarter IS NULL OR period_id IS NULL OR state_abbr IS NULL OR state_name IS NULL) AS null_keys, count(*) FILTER (WHERE (ongoing_growth_score IS NOT NULL AND (ongoing_growth_score < 0 OR ongoing_growth_score > 100)) OR (expected_growth_score IS NOT NULL AND (expected_growth_score < 0 OR expected_growth_score > 100)) OR (lending_penetration_score IS NOT NULL AND (lending_penetration_score < 0 OR lending_penetration_score > 100)) OR (low_lending_penetration_score IS NOT NULL AND (low_lending_penetration_score < 0 OR low_lending_penetration_score > 100)) OR (underserved_score IS NOT NULL AND (underserved_score < 0 OR underserved_score > 100)) OR (lender_fragmentation_score IS NOT NULL AND (lender_fragmentation_score < 0 OR lender_fragmentation_score > 100)) OR (lending_momentum_score IS NOT NULL AND (lending_momentum_score < 0 OR lending_momentum_score > 100)) OR (final_opportunity_score IS NOT NULL AND (final_opportunity_score < 0 OR final_opportunity_score > 100))) AS bad_scores, count(*) FILTER (WHERE opportunity_tier IS NOT NULL AND opportunity_tier NOT IN ('Very High', 'High', 'Moderate', 'Watchlist', 'Low')) AS bad_tiers, count(*) FILTER (WHERE recommendation IS NULL OR trim(recommendation) = '') AS missing_recommendations, count(*) FILTER (WHERE qtrly_estabs < 0) + count(*) FILTER (WHERE sba_loan_count < 0) + count(*) FILTER (WHERE sba_gross_approval_amount < 0) + count(*) FILTER (WHERE sba_loans_per_100_establishments < 0) + count(*) FILTER (WHERE sba_dollars_per_establishment < 0) AS neg_values, count(*) FILTER (WHERE sba_loan_count = 0) AS no_sba_rows FROM opportunity_mart) s
UNION ALL
SELECT 'opportunity_mart' AS check_group, 'opportunity_mart_non_negative_market_values' AS check_name, 'ERROR' AS severity, 'opportunity_mart' AS object_name, CASE WHEN neg_values = 0 THEN 'PASS' ELSE 'FAIL' END AS status, coalesce(CAST(neg_values AS VARCHAR), 'NULL') AS observed_value, '0' AS expected_value, 'Negative establishments, loans, gross and ratios, added per column' AS details, TIMESTAMP '2025-10-01 00:00:00' AS checked_at FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE scoring_version IS NULL OR state_fips IS NULL OR county_fips IS NULL OR qcew_industry_code IS NULL OR year IS NULL OR quarter IS NULL OR period_id IS NULL OR state_abbr IS NULL OR state_name IS NULL) AS null_keys, count(*) FILTER (WHERE (ongoing_growth_score IS NOT NULL AND (ongoing_growth_score < 0 OR ongoing_growth_score > 100)) OR (expected_growth_score IS NOT NULL AND (expected_growth_score < 0 OR expected_growth_score > 100)) OR (lending_penetration_score IS NOT NULL AND (lending_penetration_score < 0 OR lending_penetration_score > 100)) OR (low_lending_penetration_score IS NOT NULL AND (low_lending_penetration_score < 0 OR low_lending_penetration_score > 100)) OR (underserved_score IS NOT NULL AND (underserved_score < 0 OR underserved_score > 100)) OR (lender_fragmentation_score IS NOT NULL AND (lender_fragmentation_score < 0 OR lender_fragmentation_score > 100)) OR (lending_momentum_score IS NOT NULL AND (lending_momentum_score < 0 OR lending_momentum_score > 100)) OR (final_opportunity_score IS NOT NULL AND (final_opportunity_score < 0 OR final_opportunity_score > 100))) AS bad_scores, count(*) FILTER (WHERE opportunity_tier IS NOT NULL AND opportunity_tier NOT IN ('Very High', 'High', 'Moderate', 'Watchlist', 'Low')) AS bad_tiers, count(*) FILTER (WHERE recommendation IS NULL OR trim(recommendation) = '') AS missing_recommendations, count(*) FILTER (WHERE qtrly_estabs < 0) + count(*) FILTER (WHERE sba_loan_count < 0) + count(*) FILTER (WHERE sba_gross_approval_amount < 0) + count(*) FILTER (WHERE sba_loans_per_100_establishments < 0) + count(*) FILTER (WHERE sba_dollars_per_establishment < 0) AS neg_values, count(*) FILTER (WHERE sba_loan_count = 0) AS no_sba_rows FROM opportunity_mart) s
UNION ALL
SELECT 'opportunity_mart' AS check_group, 'opportunity_mart_latest_period_state_coverage' AS check_name, 'WARN' AS severity, 'opportunity_mart' AS object_name, CASE WHEN states >= 50 THEN 'PASS' ELSE 'FAIL' END AS status, coalesce(CAST(states AS VARCHAR), 'NULL') AS observed_value, '>= 50' AS expected_value, 'Distinct states in the latest period' AS details, TIMESTAMP '2025-10-01 00:00:00' AS checked_at FROM (SELECT count(DISTINCT state_fips) AS states, count(DISTINCT (state_fips, county_fips)) AS counties, count(DISTINCT qcew_industry_code) AS sectors FROM opportunity_mart WHERE period_id = (SELECT max(period_id) FROM opportunity_mart)) s
UNION ALL
SELECT 'opportunity_mart' AS check_group, 'opportunity_mart_latest_period_county_coverage' AS check_name, 'WARN' AS severity, 'opportunity_mart' AS object_name, CASE WHEN counties >= 2500 THEN 'PASS' ELSE 'FAIL' END AS status, coalesce(CAST(counties AS VARCHAR), 'NULL') AS observed_value, '>= 2500' AS expected_value, 'Distinct counties in the latest period' AS details, TIMESTAMP '2025-10-01 00:00:00' AS checked_at FROM (SELECT count(DISTINCT state_fips) AS states, count(DISTINCT (state_fips, county_fips)) AS counties, count(DISTINCT qcew_industry_code) AS sectors FROM opportunity_mart WHERE period_id = (SELECT max(period_id) FROM opportunity_mart)) s
UNION ALL
SELECT 'opportunity_mart' AS check_group, 'opportunity_mart_preserves_no_sba_markets' AS check_name, 'INFO' AS severity, 'opportunity_mart' AS object_name, CASE WHEN no_sba_rows > 0 THEN 'PASS' ELSE 'FAIL' END AS status, coalesce(CAST(no_sba_rows AS VARCHAR), 'NULL') AS observed_value, '> 0' AS expected_value, 'Rows with no loans are kept' AS details, TIMESTAMP '2025-10-01 00:00:00' AS checked_at FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE scoring_version IS NULL OR state_fips IS NULL OR county_fips IS NULL OR qcew_industry_code IS NULL OR year IS NULL OR quarter IS NULL OR period_id IS NULL OR state_abbr IS NULL OR state_name IS NULL) AS null_keys, count(*) FILTER (WHERE (ongoing_growth_score IS NOT NULL AND (ongoing_growth_score < 0 OR ongoing_growth_score > 100)) OR (expected_growth_score IS NOT NULL AND (expected_growth_score < 0 OR expected_growth_score > 100)) OR (lending_penetration_score IS NOT NULL AND (lending_penetration_score < 0 OR lending_penetration_score > 100)) OR (low_lending_penetration_score IS NOT NULL AND (low_lending_penetration_score < 0 OR low_lending_penetration_score > 100)) OR (underserved_score IS NOT NULL AND (underserved_score < 0 OR underserved_score > 100)) OR (lender_fragmentation_score IS NOT NULL AND (lender_fragmentation_score < 0 OR lender_fragmentation_score > 100)) OR (lending_momentum_score IS NOT NULL AND (lending_momentum_score < 0 OR lending_momentum_score > 100)) OR (final_opportunity_score IS NOT NULL AND (final_opportunity_score < 0 OR final_opportunity_score > 100))) AS bad_scores, count(*) FILTER (WHERE opportunity_tier IS NOT NULL AND opportunity_tier NOT IN ('Very High', 'High', 'Moderate', 'Watchlist', 'Low')) AS bad_tiers, count(*) FILTER (WHERE recommendation IS NULL OR trim(recommendation) = '') AS missing_recommendations, count(*) FILTER (WHERE qtrly_estabs < 0) + count(*) FILTER (WHERE sba_loan_count < 0) + count(*) FILTER (WHERE sba_gross_approval_amount < 0) + count(*) FILTER (WHERE sba_loans_per_100_establishments < 0) + count(*) FILTER (WHERE sba_dollars_per_establishment < 0) AS neg_values, count(*) FILTER (WHERE sba_loan_count = 0) AS no_sba_rows FROM opportunity_mart) s
) c WHERE status = 'FAIL'
ORDER BY CASE severity WHEN 'ERROR' THEN 0 WHEN 'WARN' THEN 1 WHEN 'INFO' THEN 2 ELSE 3 END, check_group, check_name
