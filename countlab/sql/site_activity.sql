-- uses: hourly_rollup
SELECT s.site_id, s.naam, s.gemeente, a.first_hour, a.last_hour,
       CAST(COALESCE(a.n_hours, 0) AS BIGINT) AS n_hours,
       CAST(COALESCE(a.n_dates, 0) AS BIGINT) AS n_dates,
       CAST(COALESCE(a.total, 0) AS BIGINT) AS total,
       CAST(a.total AS DOUBLE) / a.n_hours AS avg_count
FROM counter_sites s
LEFT JOIN (
  SELECT site_id, MIN("timestamp") AS first_hour, MAX("timestamp") AS last_hour, COUNT(*) AS n_hours,
         COUNT(DISTINCT CAST("timestamp" AS DATE)) AS n_dates, SUM(count) AS total
  FROM hourly_rollup GROUP BY site_id
) a ON a.site_id = s.site_id
