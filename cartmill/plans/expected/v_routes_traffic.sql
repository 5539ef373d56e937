SELECT origin_state, dest_state, count(DISTINCT order_id) AS orders FROM {{routed_lines}} GROUP BY ALL
