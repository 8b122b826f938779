SELECT
    review_id,
    order_id,
    if(number_review_score % 1 = 0, number_review_score, NULL)::BIGINT AS review_score,
    time_review_creation_date AS review_creation_date,
    time_review_answer_timestamp AS review_answer_timestamp
FROM parsed_order_reviews
WHERE review_id <> '' AND order_id <> ''
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY source_row) = 1
