-- uses: parse_readings
SELECT site_id, richting, date_trunc('hour', van) AS "timestamp", CAST(SUM(aantal) AS INTEGER) AS count
FROM parse_readings
GROUP BY site_id, richting, date_trunc('hour', van)
