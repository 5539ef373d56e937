-- One row per visit and numeric column, nulls included.
SELECT
  session_id, revenue, unnest(range(10)) AS column_no,
  unnest([
    'administrative', 'administrative_duration', 'informational', 'informational_duration', 'productrelated',
    'productrelated_duration', 'bouncerates', 'exitrates', 'pagevalues', 'specialday'
  ]) AS column_name,
  unnest([
    administrative, administrative_duration, informational, informational_duration, productrelated,
    productrelated_duration, bouncerates, exitrates, pagevalues, specialday
  ]) AS v
FROM web_sessions
