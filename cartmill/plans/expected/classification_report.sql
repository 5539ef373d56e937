WITH classes AS (
  SELECT
    actual AS scope, sessions AS hits, support,
    ifnull(hits / nullif(called, 0), 0) AS p, ifnull(hits / nullif(support, 0), 0) AS r,
    ifnull(2 * hits / nullif(called + support, 0), 0) AS f, ifnull(support / nullif(total, 0), 0) AS weight
  FROM (
    SELECT
      *, sum(sessions) OVER (PARTITION BY actual) AS support, sum(sessions) OVER (PARTITION BY predicted) AS called,
      sum(sessions) OVER () AS total
    FROM {{confusion_matrix}}
  )
  WHERE actual = predicted
),
scopes AS (
  SELECT scope, p, r, f, support FROM classes
  UNION ALL SELECT 'macro', avg(p), avg(r), avg(f), sum(support) FROM classes
  UNION ALL SELECT 'weighted', sum(p * weight), sum(r * weight), sum(f * weight), sum(support) FROM classes
)
SELECT
  scope, p AS "precision", r AS recall, f AS f1, support::BIGINT AS support,
  (SELECT ifnull(sum(hits) / nullif(sum(support), 0), 0) FROM classes) AS accuracy
FROM scopes
