SELECT * EXCLUDE (dv_load_timestamp, event_id) FROM shop_orders
