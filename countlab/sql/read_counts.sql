SELECT site_id, richting, voertuig_type, van, tot, CAST(aantal AS BIGINT) AS aantal, source_file
FROM counter_readings
WHERE source_file LIKE 'data-%.csv'
