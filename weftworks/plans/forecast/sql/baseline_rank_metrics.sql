SELECT count(*) AS series_count, avg(rank_gap) AS rank_mae,
       100 * avg((rank_gap = 0)::INT) AS hit_rate_pct,
       1 - sum(rank_gap) / sum(rank_real) AS rank_score
FROM baseline_forecast_report
