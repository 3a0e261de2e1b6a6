-- The dated rows of known buyers.
SELECT * FROM ${lake_rows} WHERE user_id <> 'Unknown' AND purchase_date IS NOT NULL
