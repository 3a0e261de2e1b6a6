WITH source AS (
    SELECT msg_partition || '-' || msg_offset AS doc_key, try(decode(payload)) AS document
    FROM purchase_topic
)
SELECT * FROM ${enriched_documents}
