-- reads: opportunity_mart
SELECT CAST(b.bin AS INTEGER) AS bin,
  s.lo + (b.bin - 1) * s.w AS lower, s.lo + b.bin * s.w AS upper, CAST(coalesce(c.row_count, 0) AS BIGINT) AS row_count
FROM (SELECT * FROM range(1, 21) r(bin)) b
CROSS JOIN (SELECT min(v) AS lo, (max(v) - min(v)) / 20 AS w FROM (SELECT CAST(final_opportunity_score AS DOUBLE) AS v FROM opportunity_mart WHERE final_opportunity_score IS NOT NULL) x) s
LEFT JOIN (
  SELECT CASE WHEN s2.w = 0 THEN 1 ELSE least(greatest(CAST(floor((x.v - s2.lo) / s2.w) AS INTEGER) + 1, 1), 20) END AS bin, count(*) AS row_count
  FROM (SELECT CAST(final_opportunity_score AS DOUBLE) AS v FROM opportunity_mart WHERE final_opportunity_score IS NOT NULL) x, (SELECT min(v) AS lo, (max(v) - min(v)) / 20 AS w FROM (SELECT CAST(final_opportunity_score AS DOUBLE) AS v FROM opportunity_mart WHERE final_opportunity_score IS NOT NULL) y) s2
  GROUP BY 1
) c ON c.bin = b.bin
ORDER BY bin
