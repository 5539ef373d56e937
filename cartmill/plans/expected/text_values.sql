-- One row per visit and categorical column or label, nulls included.
SELECT
  session_id, revenue, unnest(range(8)) AS column_no,
  unnest([
    'visit_month', 'operatingsystems', 'browser', 'visit_region', 'traffictype', 'visitortype', 'weekend', 'revenue'
  ]) AS column_name,
  unnest([
    visit_month::VARCHAR, operatingsystems::VARCHAR, browser::VARCHAR, visit_region::VARCHAR, traffictype::VARCHAR,
    visitortype::VARCHAR, weekend::VARCHAR, revenue::VARCHAR
  ]) AS v
FROM web_sessions
