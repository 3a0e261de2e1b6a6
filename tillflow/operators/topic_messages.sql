-- Every message with its fields, times and amount.
WITH source AS (
    SELECT * REPLACE (sent_at AT TIME ZONE 'UTC' AS sent_at), try(decode(payload)) AS document
    FROM purchase_topic
)
SELECT * FROM ${valued_documents}
