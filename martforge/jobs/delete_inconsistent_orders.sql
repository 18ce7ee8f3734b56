-- Raw orders without inconsistent delivered or shipped rows.
SELECT * FROM shop_orders
WHERE ((lower(rtrim(order_status, ' ')) = 'delivered' AND order_delivered_customer_date IS NULL)
    OR (lower(rtrim(order_status, ' ')) = 'shipped' AND order_delivered_carrier_date IS NULL)) IS NOT TRUE
