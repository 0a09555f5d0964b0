SELECT d::DATE AS date_day, strftime(d, '%Y%m%d')::BIGINT AS date_key,
       year(d) AS year, quarter(d) AS quarter, month(d) AS month, monthname(d) AS month_name,
       strftime(d, '%U')::BIGINT AS week_of_year, dayofweek(d) + 1 AS day_of_week,
       dayname(d) AS day_name, day(d) AS day_of_month, isodow(d) >= 6 AS is_weekend
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) AS days(d)
