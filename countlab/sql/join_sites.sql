-- uses: hourly_rollup
SELECT h.site_id, h.richting, h."timestamp", h.count, s.naam, s.lon, s.lat, s.gemeente, s.beheerder,
       s.paalnummer, s.code, s.locatie, s.interval_min, s.installatie_datum
FROM hourly_rollup h
JOIN counter_sites s ON h.site_id = s.site_id
