SELECT CAST(site_id AS VARCHAR) AS site_id, naam, lon, lat, gemeente, beheerder, paalnummer, code, locatie,
       interval_min, installatie_datum
FROM counter_sites
