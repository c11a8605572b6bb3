-- uses: filter_type
SELECT site_id, richting, TRY_CAST(van AS TIMESTAMP) AS van, aantal
FROM filter_type
WHERE TRY_CAST(van AS TIMESTAMP) IS NOT NULL AND aantal IS NOT NULL
