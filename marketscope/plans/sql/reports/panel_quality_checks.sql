-- reads: growth_scores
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
