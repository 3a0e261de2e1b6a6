WITH source AS (SELECT * FROM raw_index)
SELECT * FROM ${enriched_documents}
