SELECT *, max(key_conflicts) OVER () = 0 AS published FROM {{warehouse_counts}}
