WITH purchases AS ${lake_rows}
SELECT * FROM ${day_documents}
