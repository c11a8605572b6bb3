-- uses: hourly_features
SELECT site_id, richting, "timestamp", count, hour, day_of_week, month, year,
       is_weekend, is_morning_rush, is_evening_rush
FROM hourly_features
