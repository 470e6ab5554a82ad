-- Word frequencies of review messages per score: NFC, lower case, runs of
-- Unicode letters and digits.
WITH msgs AS (
    SELECT review_row_id, review_score, lower(nfc_normalize(review_comment_message)) AS text
    FROM order_reviews
    WHERE review_comment_message IS NOT NULL AND review_score BETWEEN 1 AND 5),
terms AS (
    SELECT review_row_id, review_score, unnest(regexp_extract_all(text, '[\pL\p{Nd}]+')) AS term FROM msgs),
per_message AS (
    SELECT review_row_id, review_score, term, count(*) AS n FROM terms GROUP BY ALL)
SELECT review_score, term, CAST(sum(n) AS BIGINT) AS term_count, count(*) AS review_count
FROM per_message GROUP BY review_score, term
