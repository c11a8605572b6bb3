-- uses: hourly_features
SELECT site_id, richting, "timestamp", day_of_week, month,
       day_of_week_sin, day_of_week_cos, month_sin, month_cos
FROM hourly_features
