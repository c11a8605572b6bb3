-- uses: hourly_features
SELECT m.municipalities, y.years,
       CASE WHEN len(y.years) <= 3 THEN y.years ELSE y.years[len(y.years) - 2:] END AS default_years
FROM (SELECT list_sort(list(DISTINCT gemeente) FILTER (WHERE gemeente IS NOT NULL)) AS municipalities FROM hourly_features) m,
     (SELECT list_sort(list(DISTINCT year)) AS years FROM hourly_features) y
