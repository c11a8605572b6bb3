-- uses: network_daily_totals
SELECT s.month, s.q1, s.median, s.q3,
       MIN(CASE WHEN t.total >= s.q1 - 1.5 * (s.q3 - s.q1) THEN t.total END) AS lower_whisker,
       MAX(CASE WHEN t.total <= s.q3 + 1.5 * (s.q3 - s.q1) THEN t.total END) AS upper_whisker,
       CAST(COUNT(*) AS BIGINT) AS n_dates,
       CAST(COUNT(*) FILTER (WHERE t.total < s.q1 - 1.5 * (s.q3 - s.q1) OR t.total > s.q3 + 1.5 * (s.q3 - s.q1)) AS BIGINT) AS n_outside
FROM (
  SELECT month, quantile_cont(total, 0.25) AS q1, quantile_cont(total, 0.5) AS median,
         quantile_cont(total, 0.75) AS q3
  FROM network_daily_totals GROUP BY month
) s
JOIN network_daily_totals t ON t.month = s.month
GROUP BY s.month, s.q1, s.median, s.q3
