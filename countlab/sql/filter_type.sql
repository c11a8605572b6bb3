-- uses: read_counts
SELECT site_id, richting, voertuig_type, van, tot, aantal, source_file
FROM read_counts
WHERE voertuig_type = 'FIETSERS'
