SELECT latitude, longitude, "timestamp", temperature_2m, precipitation, wind_speed_10m, cloud_cover
FROM (
  SELECT latitude, longitude, TRY_CAST(t[i] AS TIMESTAMP) AS "timestamp",
         temp[i] AS temperature_2m, prec[i] AS precipitation, wind[i] AS wind_speed_10m, cloud[i] AS cloud_cover,
         ROW_NUMBER() OVER (PARTITION BY latitude, longitude, TRY_CAST(t[i] AS TIMESTAMP)
                            ORDER BY fetched_at DESC, payload_id DESC) AS rn
  FROM (
    SELECT payload_id, latitude, longitude, fetched_at, t, temp, prec, wind, cloud,
           UNNEST(range(1, len(t) + 1)) AS i
    FROM (
      SELECT payload_id, latitude, longitude, fetched_at,
             CAST(json_extract(body, '$.hourly.time') AS VARCHAR[]) AS t,
             CAST(json_extract(body, '$.hourly.temperature_2m') AS DOUBLE[]) AS temp,
             CAST(json_extract(body, '$.hourly.precipitation') AS DOUBLE[]) AS prec,
             CAST(json_extract(body, '$.hourly.wind_speed_10m') AS DOUBLE[]) AS wind,
             CAST(json_extract(body, '$.hourly.cloud_cover') AS DOUBLE[]) AS cloud
      FROM weather_payloads
    ) p
  ) e
  WHERE TRY_CAST(t[i] AS TIMESTAMP) IS NOT NULL
) d
WHERE rn = 1
