-- uses: hourly_features
SELECT s.site_id, s.month, s.q1, s.median, s.q3,
       MIN(CASE WHEN t.total >= s.q1 - 1.5 * (s.q3 - s.q1) THEN t.total END) AS lower_whisker,
       MAX(CASE WHEN t.total <= s.q3 + 1.5 * (s.q3 - s.q1) THEN t.total END) AS upper_whisker,
       CAST(COUNT(*) AS BIGINT) AS n_dates,
       CAST(COUNT(*) FILTER (WHERE t.total < s.q1 - 1.5 * (s.q3 - s.q1) OR t.total > s.q3 + 1.5 * (s.q3 - s.q1)) AS BIGINT) AS n_outside
FROM (
  SELECT site_id, month, quantile_cont(total, 0.25) AS q1, quantile_cont(total, 0.5) AS median,
         quantile_cont(total, 0.75) AS q3
  FROM (SELECT site_id, CAST("timestamp" AS DATE) AS date, CAST(month("timestamp") AS INTEGER) AS month,
               CAST(SUM(count) AS DOUBLE) AS total
        FROM hourly_features GROUP BY 1, 2, 3) d
  GROUP BY site_id, month
) s
JOIN (SELECT site_id, CAST("timestamp" AS DATE) AS date, CAST(month("timestamp") AS INTEGER) AS month,
             CAST(SUM(count) AS DOUBLE) AS total
      FROM hourly_features GROUP BY 1, 2, 3) t
  ON t.site_id = s.site_id AND t.month = s.month
GROUP BY s.site_id, s.month, s.q1, s.median, s.q3
