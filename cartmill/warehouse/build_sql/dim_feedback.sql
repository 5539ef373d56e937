-- The least row of each review id, nulls last.
INSERT OVERWRITE ${warehouse}.dim_feedback
SELECT feedback_id, review.order_id, review.feedback_score, review.feedback_form_sent_date, review.feedback_answer_date
FROM (
  SELECT
    feedback_id,
    min(struct(
      order_id IS NULL, order_id,
      feedback_score IS NULL, feedback_score,
      feedback_form_sent_date IS NULL, feedback_form_sent_date,
      feedback_answer_date IS NULL, feedback_answer_date
    )) AS review
  FROM ${feedback}
  GROUP BY ALL
);
