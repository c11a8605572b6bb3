-- uses: hourly_features
SELECT site_id, richting, "timestamp", covid_period FROM hourly_features
