-- uses: hourly_features
SELECT year, CAST(SUM(count) AS BIGINT) AS total FROM hourly_features GROUP BY year
