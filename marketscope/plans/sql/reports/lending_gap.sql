-- reads: growth_features, lending_markets
SELECT *, expected_loans - loans_4q AS loan_gap, expected_gross - CAST(gross_4q AS DOUBLE) AS gross_gap
FROM (
  SELECT *,
    qtrly_estabs * (CAST(sum(loans_4q) OVER sector AS DOUBLE) / nullif(CAST(sum(qtrly_estabs) OVER sector AS DOUBLE), 0)) AS expected_loans,
    qtrly_estabs * (CAST(sum(gross_4q) OVER sector AS DOUBLE) / nullif(CAST(sum(qtrly_estabs) OVER sector AS DOUBLE), 0)) AS expected_gross
  FROM (
    SELECT m.state_fips, m.county_fips, m.qcew_industry_code, m.period_id, m.qtrly_estabs,
      CAST(coalesce(sum(l.sba_loan_count), 0) AS BIGINT) AS loans_4q, CAST(coalesce(sum(l.sba_gross_approval_amount), 0) AS DECIMAL(38, 2)) AS gross_4q
    FROM (
      SELECT state_fips, county_fips, qcew_industry_code, period_id, CAST(greatest(coalesce(max(qtrly_estabs), 0), 0) AS BIGINT) AS qtrly_estabs
      FROM growth_features WHERE period_id = (SELECT max(period_id) FROM growth_features) GROUP BY ALL
    ) m
    LEFT JOIN lending_markets l ON l.state_fips = m.state_fips AND l.county_fips = m.county_fips AND l.qcew_industry_code = m.qcew_industry_code
      AND l.year * 4 + l.quarter BETWEEN m.period_id - 3 AND m.period_id
    GROUP BY ALL
  )
  WINDOW sector AS (PARTITION BY qcew_industry_code)
)
