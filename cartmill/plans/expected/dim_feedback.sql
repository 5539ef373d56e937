SELECT DISTINCT ON (feedback_id)
  feedback_id AS feedbackid, order_id AS orderid, feedback_score AS feedbackscore,
  feedback_form_sent_date AS feedbackformsentdate, feedback_answer_date AS feedbackanswerdate
FROM order_feedback
ORDER BY ALL NULLS LAST
