SELECT date, strftime(date, '%Y%m%d')::INT AS date_key, year(date)::INT AS year, quarter(date)::INT AS quarter,
       month(date)::INT AS month, day(date)::INT AS day, (dayofweek(date) + 1)::INT AS day_of_week,
       isodow(date) >= 6 AS is_weekend
FROM active_dates
