-- uses: hourly_rollup
SELECT h.site_id, h.richting, d.omschrijving, h.n_hours, h.total,
       CAST(h.total AS DOUBLE) / NULLIF(CAST(SUM(h.total) OVER (PARTITION BY h.site_id) AS DOUBLE), 0) AS share
FROM (
  SELECT site_id, richting, CAST(COUNT(*) AS BIGINT) AS n_hours, CAST(SUM(count) AS BIGINT) AS total
  FROM hourly_rollup GROUP BY site_id, richting
) h
LEFT JOIN (
  SELECT site_id, richting, MIN(omschrijving) AS omschrijving FROM counter_directions GROUP BY site_id, richting
) d ON d.site_id = h.site_id AND d.richting = h.richting
