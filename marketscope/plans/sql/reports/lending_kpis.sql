-- reads: opportunity_mart
SELECT CAST(coalesce(sum(sba_loan_count), 0) AS BIGINT) AS loans,
  CAST(coalesce(sum(sba_gross_approval_amount), 0) AS DECIMAL(38,2)) AS gross_approval_amount,
  CAST(coalesce(sum(sba_jobs_supported), 0) AS BIGINT) AS jobs_supported,
  count(*) FILTER (WHERE sba_loan_count = 0) AS markets_without_loans,
  avg(lender_hhi_by_amount) AS mean_hhi_by_amount,
  avg(top_lender_share_by_amount) AS mean_top_share_by_amount,
  count(*) FILTER (WHERE lender_concentration_tier = 'high_concentration') AS high_concentration_markets
FROM opportunity_mart WHERE period_id = (SELECT max(period_id) FROM opportunity_mart)
