-- uses: hourly_rollup
SELECT DISTINCT d AS date, CAST(y AS INTEGER) AS year
FROM (
  SELECT y, UNNEST([make_date(y, 1, 1), make_date(y, 5, 1), make_date(y, 7, 21), make_date(y, 8, 15),
                    make_date(y, 11, 1), make_date(y, 11, 11), make_date(y, 12, 25),
                    easter, easter + 1, easter + 39, easter + 49, easter + 50]) AS d
  FROM (
    SELECT y, make_date(y, CAST((h + l - 7 * m + 114) // 31 AS INTEGER),
                        CAST((h + l - 7 * m + 114) % 31 + 1 AS INTEGER)) AS easter
    FROM (
      SELECT y, h, l, (a + 11 * h + 22 * l) // 451 AS m
      FROM (
        SELECT y, a, h, (32 + 2 * e + 2 * i - h - k) % 7 AS l
        FROM (
          SELECT y, a, e, i, k, (19 * a + b - d - g + 15) % 30 AS h
          FROM (
            SELECT y, y % 19 AS a, y // 100 AS b, (y // 100) // 4 AS d, (y // 100) % 4 AS e,
                   ((y // 100) - ((y // 100) + 8) // 25 + 1) // 3 AS g, (y % 100) // 4 AS i, (y % 100) % 4 AS k
            FROM (SELECT DISTINCT CAST(year("timestamp") AS BIGINT) AS y FROM hourly_rollup) years
          ) s1
        ) s2
      ) s3
    ) s4
  ) s5
) s6
