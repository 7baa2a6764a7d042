-- reads: growth_features
SELECT growth_signal_flag, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM growth_features GROUP BY growth_signal_flag
