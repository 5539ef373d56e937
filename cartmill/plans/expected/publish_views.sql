SELECT 'v_kpis' AS view_name, count(*) AS row_count FROM {{v_kpis}}
UNION ALL SELECT 'v_orders_by_month', count(*) FROM {{v_orders_by_month}}
UNION ALL SELECT 'v_orders_by_season', count(*) FROM {{v_orders_by_season}}
UNION ALL SELECT 'v_orders_by_hour', count(*) FROM {{v_orders_by_hour}}
UNION ALL SELECT 'v_payment_preferences', count(*) FROM {{v_payment_preferences}}
UNION ALL SELECT 'v_avg_installments', count(*) FROM {{v_avg_installments}}
UNION ALL SELECT 'v_avg_installments_by_type', count(*) FROM {{v_avg_installments_by_type}}
UNION ALL SELECT 'v_purchases_by_state', count(*) FROM {{v_purchases_by_state}}
UNION ALL SELECT 'v_routes_traffic', count(*) FROM {{v_routes_traffic}}
UNION ALL SELECT 'v_routes_delay', count(*) FROM {{v_routes_delay}}
UNION ALL SELECT 'v_late_orders', count(*) FROM {{v_late_orders}}
UNION ALL SELECT 'v_delay_feedback_corr', count(*) FROM {{v_delay_feedback_corr}}
UNION ALL SELECT 'v_avg_shipping_time_by_state', count(*) FROM {{v_avg_shipping_time_by_state}}
UNION ALL SELECT 'v_avg_shipping_time_by_route', count(*) FROM {{v_avg_shipping_time_by_route}}
UNION ALL SELECT 'v_avg_eta_vs_actual_diff', count(*) FROM {{v_avg_eta_vs_actual_diff}}
