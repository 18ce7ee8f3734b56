-- The calendar over the whole years of the purchase dates.
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date_full,
  CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
  CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
  CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, strftime(d, '%A') AS day_name,
  strftime(d, '%B') AS month_name
FROM (SELECT CAST(g AS DATE) AS d FROM generate_series(
  (SELECT make_date(year(min(order_purchase_timestamp)), 1, 1) FROM shop_orders),
  (SELECT make_date(year(max(order_purchase_timestamp)), 12, 31) FROM shop_orders),
  INTERVAL 1 DAY) t(g))
