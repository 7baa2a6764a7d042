-- reads: opportunity_mart
SELECT 'ongoing_growth_score' AS x, 'ongoing_growth_score' AS y, count(CASE WHEN ongoing_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN ongoing_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END)) > 0 THEN 1.0 END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'ongoing_growth_score' AS x, 'expected_growth_score' AS y, count(CASE WHEN ongoing_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN ongoing_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END)) * (CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'ongoing_growth_score' AS x, 'lending_penetration_score' AS y, count(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END)) * (CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'ongoing_growth_score' AS x, 'low_lending_penetration_score' AS y, count(CASE WHEN ongoing_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN ongoing_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END)) * (CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'ongoing_growth_score' AS x, 'underserved_score' AS y, count(CASE WHEN ongoing_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN ongoing_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END)) * (CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'ongoing_growth_score' AS x, 'lender_fragmentation_score' AS y, count(CASE WHEN ongoing_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN ongoing_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END)) * (CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'ongoing_growth_score' AS x, 'lending_momentum_score' AS y, count(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END)) * (CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'ongoing_growth_score' AS x, 'final_opportunity_score' AS y, count(CASE WHEN ongoing_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN ongoing_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END)) * (CAST(count(CASE WHEN ongoing_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN ongoing_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN ongoing_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN ongoing_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'expected_growth_score' AS x, 'ongoing_growth_score' AS y, count(CASE WHEN expected_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN expected_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END)) * (CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'expected_growth_score' AS x, 'expected_growth_score' AS y, count(CASE WHEN expected_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN expected_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END)) > 0 THEN 1.0 END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'expected_growth_score' AS x, 'lending_penetration_score' AS y, count(CASE WHEN expected_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN expected_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END)) * (CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'expected_growth_score' AS x, 'low_lending_penetration_score' AS y, count(CASE WHEN expected_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN expected_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END)) * (CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'expected_growth_score' AS x, 'underserved_score' AS y, count(CASE WHEN expected_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN expected_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END)) * (CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'expected_growth_score' AS x, 'lender_fragmentation_score' AS y, count(CASE WHEN expected_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN expected_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END)) * (CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'expected_growth_score' AS x, 'lending_momentum_score' AS y, count(CASE WHEN expected_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN expected_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END)) * (CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'expected_growth_score' AS x, 'final_opportunity_score' AS y, count(CASE WHEN expected_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN expected_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END)) * (CAST(count(CASE WHEN expected_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN expected_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN expected_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN expected_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN expected_growth_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'lending_penetration_score' AS x, 'ongoing_growth_score' AS y, count(CASE WHEN lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END)) * (CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'lending_penetration_score' AS x, 'expected_growth_score' AS y, count(CASE WHEN lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END)) * (CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'lending_penetration_score' AS x, 'lending_penetration_score' AS y, count(CASE WHEN lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END)) > 0 THEN 1.0 END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'lending_penetration_score' AS x, 'low_lending_penetration_score' AS y, count(CASE WHEN lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END)) * (CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'lending_penetration_score' AS x, 'underserved_score' AS y, count(CASE WHEN lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END)) * (CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'lending_penetration_score' AS x, 'lender_fragmentation_score' AS y, count(CASE WHEN lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END)) * (CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'lending_penetration_score' AS x, 'lending_momentum_score' AS y, count(CASE WHEN lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END)) * (CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'lending_penetration_score' AS x, 'final_opportunity_score' AS y, count(CASE WHEN lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END)) * (CAST(count(CASE WHEN lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'low_lending_penetration_score' AS x, 'ongoing_growth_score' AS y, count(CASE WHEN low_lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN low_lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END)) * (CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'low_lending_penetration_score' AS x, 'expected_growth_score' AS y, count(CASE WHEN low_lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN low_lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END)) * (CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'low_lending_penetration_score' AS x, 'lending_penetration_score' AS y, count(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END)) * (CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'low_lending_penetration_score' AS x, 'low_lending_penetration_score' AS y, count(CASE WHEN low_lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN low_lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END)) > 0 THEN 1.0 END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'low_lending_penetration_score' AS x, 'underserved_score' AS y, count(CASE WHEN low_lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN low_lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END)) * (CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'low_lending_penetration_score' AS x, 'lender_fragmentation_score' AS y, count(CASE WHEN low_lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN low_lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END)) * (CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'low_lending_penetration_score' AS x, 'lending_momentum_score' AS y, count(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END)) * (CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'low_lending_penetration_score' AS x, 'final_opportunity_score' AS y, count(CASE WHEN low_lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN low_lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END)) * (CAST(count(CASE WHEN low_lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN low_lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN low_lending_penetration_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'underserved_score' AS x, 'ongoing_growth_score' AS y, count(CASE WHEN underserved_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN underserved_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN underserved_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN underserved_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN underserved_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN underserved_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END)) * (CAST(count(CASE WHEN underserved_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'underserved_score' AS x, 'expected_growth_score' AS y, count(CASE WHEN underserved_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN underserved_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN underserved_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN underserved_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN underserved_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN underserved_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END)) * (CAST(count(CASE WHEN underserved_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'underserved_score' AS x, 'lending_penetration_score' AS y, count(CASE WHEN underserved_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN underserved_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN underserved_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN underserved_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN underserved_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN underserved_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END)) * (CAST(count(CASE WHEN underserved_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'underserved_score' AS x, 'low_lending_penetration_score' AS y, count(CASE WHEN underserved_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN underserved_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN underserved_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN underserved_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN underserved_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN underserved_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END)) * (CAST(count(CASE WHEN underserved_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'underserved_score' AS x, 'underserved_score' AS y, count(CASE WHEN underserved_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN underserved_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN underserved_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN underserved_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END)) > 0 THEN 1.0 END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'underserved_score' AS x, 'lender_fragmentation_score' AS y, count(CASE WHEN underserved_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN underserved_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN underserved_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN underserved_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN underserved_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN underserved_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END)) * (CAST(count(CASE WHEN underserved_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'underserved_score' AS x, 'lending_momentum_score' AS y, count(CASE WHEN underserved_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN underserved_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN underserved_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN underserved_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN underserved_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN underserved_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END)) * (CAST(count(CASE WHEN underserved_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'underserved_score' AS x, 'final_opportunity_score' AS y, count(CASE WHEN underserved_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN underserved_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN underserved_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN underserved_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN underserved_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN underserved_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END)) * (CAST(count(CASE WHEN underserved_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN underserved_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN underserved_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN underserved_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN underserved_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'lender_fragmentation_score' AS x, 'ongoing_growth_score' AS y, count(CASE WHEN lender_fragmentation_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN lender_fragmentation_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END)) * (CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'lender_fragmentation_score' AS x, 'expected_growth_score' AS y, count(CASE WHEN lender_fragmentation_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN lender_fragmentation_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END)) * (CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'lender_fragmentation_score' AS x, 'lending_penetration_score' AS y, count(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END)) * (CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'lender_fragmentation_score' AS x, 'low_lending_penetration_score' AS y, count(CASE WHEN lender_fragmentation_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN lender_fragmentation_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END)) * (CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'lender_fragmentation_score' AS x, 'underserved_score' AS y, count(CASE WHEN lender_fragmentation_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN lender_fragmentation_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END)) * (CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'lender_fragmentation_score' AS x, 'lender_fragmentation_score' AS y, count(CASE WHEN lender_fragmentation_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN lender_fragmentation_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END)) > 0 THEN 1.0 END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'lender_fragmentation_score' AS x, 'lending_momentum_score' AS y, count(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END)) * (CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'lender_fragmentation_score' AS x, 'final_opportunity_score' AS y, count(CASE WHEN lender_fragmentation_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN lender_fragmentation_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END)) * (CAST(count(CASE WHEN lender_fragmentation_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN lender_fragmentation_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN lender_fragmentation_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'lending_momentum_score' AS x, 'ongoing_growth_score' AS y, count(CASE WHEN lending_momentum_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN lending_momentum_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END)) * (CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'lending_momentum_score' AS x, 'expected_growth_score' AS y, count(CASE WHEN lending_momentum_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN lending_momentum_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END)) * (CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'lending_momentum_score' AS x, 'lending_penetration_score' AS y, count(CASE WHEN lending_momentum_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN lending_momentum_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END)) * (CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'lending_momentum_score' AS x, 'low_lending_penetration_score' AS y, count(CASE WHEN lending_momentum_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN lending_momentum_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END)) * (CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'lending_momentum_score' AS x, 'underserved_score' AS y, count(CASE WHEN lending_momentum_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN lending_momentum_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END)) * (CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'lending_momentum_score' AS x, 'lender_fragmentation_score' AS y, count(CASE WHEN lending_momentum_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN lending_momentum_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END)) * (CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'lending_momentum_score' AS x, 'lending_momentum_score' AS y, count(CASE WHEN lending_momentum_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN lending_momentum_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END)) > 0 THEN 1.0 END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'lending_momentum_score' AS x, 'final_opportunity_score' AS y, count(CASE WHEN lending_momentum_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN lending_momentum_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END)) * (CAST(count(CASE WHEN lending_momentum_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN lending_momentum_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN lending_momentum_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN lending_momentum_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'final_opportunity_score' AS x, 'ongoing_growth_score' AS y, count(CASE WHEN final_opportunity_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN final_opportunity_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END)) * (CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND ongoing_growth_score IS NOT NULL THEN CAST(ongoing_growth_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'final_opportunity_score' AS x, 'expected_growth_score' AS y, count(CASE WHEN final_opportunity_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN final_opportunity_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END)) * (CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND expected_growth_score IS NOT NULL THEN CAST(expected_growth_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'final_opportunity_score' AS x, 'lending_penetration_score' AS y, count(CASE WHEN final_opportunity_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN final_opportunity_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END)) * (CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND lending_penetration_score IS NOT NULL THEN CAST(lending_penetration_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'final_opportunity_score' AS x, 'low_lending_penetration_score' AS y, count(CASE WHEN final_opportunity_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN final_opportunity_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END)) * (CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND low_lending_penetration_score IS NOT NULL THEN CAST(low_lending_penetration_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'final_opportunity_score' AS x, 'underserved_score' AS y, count(CASE WHEN final_opportunity_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN final_opportunity_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END)) * (CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND underserved_score IS NOT NULL THEN CAST(underserved_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'final_opportunity_score' AS x, 'lender_fragmentation_score' AS y, count(CASE WHEN final_opportunity_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN final_opportunity_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END)) * (CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND lender_fragmentation_score IS NOT NULL THEN CAST(lender_fragmentation_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'final_opportunity_score' AS x, 'lending_momentum_score' AS y, count(CASE WHEN final_opportunity_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN final_opportunity_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END)) > 0 THEN least(greatest((CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END)) / sqrt((CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END)) * (CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND lending_momentum_score IS NOT NULL THEN CAST(lending_momentum_score AS DOUBLE) END))), -1.0), 1.0) END AS pearson FROM opportunity_mart
UNION ALL
SELECT 'final_opportunity_score' AS x, 'final_opportunity_score' AS y, count(CASE WHEN final_opportunity_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS n, CASE WHEN count(CASE WHEN final_opportunity_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) >= 2 AND (CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END)) > 0 AND (CAST(count(CASE WHEN final_opportunity_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) AS DOUBLE) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END * CASE WHEN final_opportunity_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) - sum(CASE WHEN final_opportunity_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END) * sum(CASE WHEN final_opportunity_score IS NOT NULL AND final_opportunity_score IS NOT NULL THEN CAST(final_opportunity_score AS DOUBLE) END)) > 0 THEN 1.0 END AS pearson FROM opportunity_mart
