-- reads: growth_features
SELECT row_number() OVER o AS county_rank, state_fips, county_fips, establishments,
  CAST(establishments AS DOUBLE) / sum(establishments) OVER () AS share,
  CAST(sum(establishments) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / sum(establishments) OVER () AS cumulative_share
FROM (SELECT state_fips, county_fips, CAST(coalesce(sum(qtrly_estabs), 0) AS BIGINT) AS establishments
      FROM growth_features WHERE period_id = (SELECT max(period_id) FROM growth_features) GROUP BY ALL) c
WINDOW o AS (ORDER BY establishments DESC, state_fips, county_fips)
