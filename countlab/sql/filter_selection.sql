-- uses: join_sites
SELECT site_id, richting, "timestamp", count, gemeente, CAST(year("timestamp") AS INTEGER) AS year
FROM join_sites
WHERE year("timestamp") IN (
  SELECT y FROM (SELECT DISTINCT year("timestamp") AS y FROM join_sites) ys ORDER BY y DESC LIMIT 3)
