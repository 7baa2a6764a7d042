-- reads: staged_panel
SELECT state_fips, county_fips, qcew_industry_code, year, quarter, count(*) AS row_count
FROM staged_panel GROUP BY ALL HAVING count(*) > 1
