SELECT
  session_id,
  administrative::DOUBLE AS administrative, administrative_duration, informational::DOUBLE AS informational,
  informational_duration, productrelated_duration, bouncerates, pagevalues, specialday,
  visit_month, operatingsystems::VARCHAR AS operatingsystems, browser::VARCHAR AS browser,
  visit_region::VARCHAR AS visit_region, traffictype::VARCHAR AS traffictype, visitortype, weekend,
  CASE revenue WHEN 'FALSE' THEN 0 WHEN 'TRUE' THEN 1 END AS label
FROM web_sessions
