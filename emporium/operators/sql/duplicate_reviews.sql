-- Review records loaded more than once for the same review and order.
SELECT review_id, order_id, count(*) AS copies,
       count(DISTINCT (review_score, review_comment_title, review_comment_message,
                       review_creation_date, review_answer_timestamp)) = 1 AS identical,
       min(review_row_id) AS first_row_id
FROM order_reviews
WHERE review_id IS NOT NULL AND order_id IS NOT NULL
GROUP BY review_id, order_id
HAVING count(*) > 1
