WITH days AS (
    SELECT unnest(generate_series(min(shift_date), max(shift_date), INTERVAL 1 DAY))::DATE AS day
    FROM shift_log
)
SELECT strftime(day, '%Y%m%d')::INT AS date_key, day AS full_date, year(day)::INT AS year,
       quarter(day)::INT AS quarter, 'Q' || quarter(day) AS quarter_name,
       month(day)::INT AS month, monthname(day) AS month_name, strftime(day, '%m-%Y') AS month_year,
       week(day)::INT AS week_of_year, dayofmonth(day)::INT AS day_of_month,
       isodow(day)::INT AS day_of_week, dayname(day) AS day_name,
       isodow(day) > 5 AS is_weekend, false AS is_holiday
FROM days
