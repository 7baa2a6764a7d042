-- reads: staged_panel, raw_panel
SELECT 'duplicate_key_rows' AS monitor, CAST(coalesce(sum(c), 0) AS DOUBLE) AS value
FROM (SELECT count(*) AS c FROM staged_panel GROUP BY state_fips, county_fips, qcew_industry_code, year, quarter HAVING count(*) > 1) d
UNION ALL SELECT 'raw_null_establishments', CAST(count(*) FILTER (WHERE qtrly_estabs IS NULL) AS DOUBLE) FROM raw_panel
UNION ALL SELECT 'latest_period_sector_count', CAST(count(DISTINCT qcew_industry_code) AS DOUBLE) FROM staged_panel WHERE period_id = (SELECT max(period_id) FROM staged_panel)
UNION ALL SELECT 'extreme_yoy_share', CAST(count(*) FILTER (WHERE abs(oty_qtrly_estabs_pct_chg) > 100) AS DOUBLE) / count(*) FROM staged_panel
