-- reads: staged_panel
SELECT qcew_industry_code, count(*) AS row_count FROM staged_panel
WHERE qcew_industry_code IS NULL OR qcew_industry_code NOT IN (SELECT qcew_industry_code FROM dim_sectors)
GROUP BY qcew_industry_code
