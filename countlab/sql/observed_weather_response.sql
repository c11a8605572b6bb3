-- uses: daily_rollup
SELECT date, site_id, gemeente, temperature_2m, count FROM daily_rollup
