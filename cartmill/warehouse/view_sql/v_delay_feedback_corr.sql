-- Pearson correlation between whole hours of delay and review score, with one pair per review.
-- The sums are exact integers, so a constant side has a spread of exactly 0 and gives null.
WITH reviews AS (
  SELECT
    orderid,
    count(feedbackscore) AS review_count,
    sum(feedbackscore) AS scores,
    sum(CAST(feedbackscore AS DECIMAL(10, 0)) * feedbackscore) AS squared_scores
  FROM {dim_feedback}
  GROUP BY ALL
),
delays AS (
  SELECT orderid, CAST((delivereddate - estimatedtimedelivery) DIV INTERVAL '1' HOUR AS DECIMAL(10, 0)) AS delay
  FROM {dim_orders}
  WHERE delivereddate IS NOT NULL AND estimatedtimedelivery IS NOT NULL
),
sums AS (
  SELECT
    sum(review_count) AS n,
    sum(delay * review_count) AS x,
    sum(CAST(scores AS DECIMAL(19, 0))) AS y,
    sum(delay * delay * review_count) AS xx,
    sum(squared_scores) AS yy,
    sum(delay * scores) AS xy
  FROM reviews JOIN delays USING (orderid)
)
SELECT try_divide(CAST(n * xy - x * y AS DOUBLE), sqrt(CAST(n * xx - x * x AS DOUBLE) * (n * yy - y * y))) AS corr
FROM sums
