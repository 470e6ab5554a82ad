-- uses models
-- Review counts and hours to answer per review score.
SELECT review_score, count(*) AS review_count,
       count(*) FILTER (WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL) AS answered_count,
       avg(date_diff('microsecond', review_creation_date, review_answer_timestamp) / 3600000000.0) AS average_hours_to_answer,
       max(date_diff('microsecond', review_creation_date, review_answer_timestamp) / 3600000000.0) AS max_hours_to_answer
FROM stg_order_reviews GROUP BY review_score
