SELECT
  session_id,
  slots[1] AS visit_month_slot, slots[2] AS operatingsystems_slot, slots[3] AS browser_slot,
  slots[4] AS visit_region_slot, slots[5] AS traffictype_slot, slots[6] AS visitortype_slot,
  slots[7] AS weekend_slot,
  (SELECT count(*) FROM {{category_slots}})::INT AS slot_count
FROM (
  SELECT session_id, list(slot ORDER BY column_no) AS slots
  FROM {{text_values}} LEFT JOIN {{category_slots}} USING (column_name, v)
  GROUP BY ALL
)
