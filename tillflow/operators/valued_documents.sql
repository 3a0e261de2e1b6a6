-- The decoded documents of `source` with their times, amounts and tidy names.
WITH stamped AS ${decoded_documents}
SELECT
    *,
    CASE WHEN event_at IS NOT NULL THEN try_cast("timestamp"[:10] AS DATE) END AS purchase_date,
    CASE
        WHEN regexp_full_match(price, ' *[+-]?\d+(\.\d+)? *')
        THEN try_cast(price AS DECIMAL(28, 12))
    END AS sent_price,
    round(sent_price * quantity, 2) AS amount,
    trim(array_to_string(
        list_transform(string_split(lower(product), ' '), lambda w: upper(w[1]) || w[2:]), ' '
    ), ' ') AS tidy_product,
    trim(array_to_string(
        list_transform(string_split(lower(category), ' '), lambda w: upper(w[1]) || w[2:]), ' '
    ), ' ') AS tidy_category
FROM ${event_times}
