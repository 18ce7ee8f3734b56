-- Calendar attributes of each distinct purchase date.
SELECT d AS date_full, strftime(d, '%Y-%m-%d') AS iso_date, CAST(year(d) AS INTEGER) AS year,
  CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
  CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, strftime(d, '%A') AS day_name, strftime(d, '%B') AS month_name
FROM (SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) AS d FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL)
