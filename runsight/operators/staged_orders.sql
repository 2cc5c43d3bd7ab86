-- Orders with a positive total and their month (DuckDB SQL over the view order_header).
SELECT order_id, truck_id, location_id, customer_id, order_channel, order_ts,
       date_trunc('month', order_ts) AS order_month, order_amount, order_total
FROM order_header
WHERE order_total > 0
