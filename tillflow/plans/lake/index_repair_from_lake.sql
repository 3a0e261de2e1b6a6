SELECT *
FROM (SELECT * FROM purchase_lake EXCEPT ALL SELECT * EXCLUDE (doc_key) FROM purchase_index)
WHERE try(make_date(year, month, day)) >= DATE '2026-03-16'
