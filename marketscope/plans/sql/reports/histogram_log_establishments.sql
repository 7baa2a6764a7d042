-- reads: growth_features
SELECT CAST(b.bin AS INTEGER) AS bin,
  s.lo + (b.bin - 1) * s.w AS lower, s.lo + b.bin * s.w AS upper, CAST(coalesce(c.row_count, 0) AS BIGINT) AS row_count
FROM (SELECT * FROM range(1, 31) r(bin)) b
CROSS JOIN (SELECT min(v) AS lo, (max(v) - min(v)) / 30 AS w FROM (SELECT log10(CAST(qtrly_estabs AS DOUBLE)) AS v FROM growth_features WHERE period_id = (SELECT max(period_id) FROM growth_features) AND qtrly_estabs > 0) x) s
LEFT JOIN (
  SELECT CASE WHEN s2.w = 0 THEN 1 ELSE least(greatest(CAST(floor((x.v - s2.lo) / s2.w) AS INTEGER) + 1, 1), 30) END AS bin, count(*) AS row_count
  FROM (SELECT log10(CAST(qtrly_estabs AS DOUBLE)) AS v FROM growth_features WHERE period_id = (SELECT max(period_id) FROM growth_features) AND qtrly_estabs > 0) x, (SELECT min(v) AS lo, (max(v) - min(v)) / 30 AS w FROM (SELECT log10(CAST(qtrly_estabs AS DOUBLE)) AS v FROM growth_features WHERE period_id = (SELECT max(period_id) FROM growth_features) AND qtrly_estabs > 0) y) s2
  GROUP BY 1
) c ON c.bin = b.bin
ORDER BY bin
