-- uses: hourly_features
SELECT b.site_id, b.gemeente, CAST(g.dow AS INTEGER) AS day_of_week, CAST(h.hr AS INTEGER) AS hour, c.avg_count
FROM (
  SELECT site_id, MAX(gemeente) AS gemeente FROM hourly_features GROUP BY site_id
  ORDER BY SUM(count) DESC, site_id ASC LIMIT 1
) b
CROSS JOIN (SELECT UNNEST(range(0, 7)) AS dow) g
CROSS JOIN (SELECT UNNEST(range(0, 24)) AS hr) h
LEFT JOIN (
  SELECT site_id, day_of_week, hour, AVG(count) AS avg_count FROM hourly_features GROUP BY 1, 2, 3
) c ON c.site_id = b.site_id AND c.day_of_week = g.dow AND c.hour = h.hr
