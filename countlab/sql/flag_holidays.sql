-- uses: hourly_features
SELECT site_id, richting, "timestamp", is_holiday FROM hourly_features
