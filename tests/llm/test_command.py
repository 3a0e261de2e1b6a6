from tillflow.llm.__main__ import main


def test_cli_writes_report_with_one_row_per_document(spark, corpus, folder):
    main(["personal_data", "--tables", corpus, "--output", f"{folder}/report"])

    assert spark.read.parquet(f"{folder}/report").count() == 1000
