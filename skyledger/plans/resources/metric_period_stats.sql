-- with: series
SELECT resource_id, metric, stat, window_start, value, samples FROM period_stats
