-- reads: prototypes
SELECT CAST(row_number() OVER (ORDER BY proto_yoy DESC NULLS LAST, state_fips, county_fips, qcew_industry_code) AS INTEGER) AS rank_no,
  state_fips, county_fips, qcew_industry_code, period_id, proto_yoy, score_confidence
FROM prototypes WHERE period_id = (SELECT max(period_id) FROM prototypes)
ORDER BY rank_no LIMIT 50
