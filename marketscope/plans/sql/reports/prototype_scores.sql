-- reads: prototypes
SELECT state_fips, county_fips, qcew_industry_code, period_id, qtrly_estabs, proto_yoy, proto_qoq_yoy, proto_expected, score_confidence FROM prototypes
