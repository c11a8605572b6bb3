-- uses: hourly_rollup
SELECT h.site_id, h.richting, h."timestamp", h.count, s.lat, s.lon
FROM hourly_rollup h
LEFT JOIN counter_sites s ON CAST(h.site_id AS VARCHAR) = CAST(s.site_id AS VARCHAR)
