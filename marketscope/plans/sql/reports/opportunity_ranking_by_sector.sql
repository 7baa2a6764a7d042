-- reads: opportunity_mart
SELECT qcew_industry_code, sector_name, count(*) AS markets,
  count(*) FILTER (WHERE opportunity_tier IN ('Very High', 'High')) AS high_or_better,
  avg(final_opportunity_score) AS mean_final_score, avg(underserved_score) AS mean_underserved_score,
  CAST(coalesce(sum(qtrly_estabs), 0) AS BIGINT) AS establishments, CAST(coalesce(sum(sba_loan_count), 0) AS BIGINT) AS loans,
  CAST(coalesce(sum(sba_gross_approval_amount), 0) AS DECIMAL(38,2)) AS gross_approval_amount
FROM opportunity_mart WHERE period_id = (SELECT max(period_id) FROM opportunity_mart)
GROUP BY qcew_industry_code, sector_name
ORDER BY high_or_better DESC, mean_final_score DESC NULLS LAST, qcew_industry_code ASC NULLS LAST

