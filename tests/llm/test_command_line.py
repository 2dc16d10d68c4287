from shoptide.llm import __main__ as command_line


def test_writes_query_result_to_parquet(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(
        ["page-texts", str(data_dir / "sf0.001"), str(tmp_path / "texts")]
    )
    assert spark.read.parquet(str(tmp_path / "texts")).columns == [
        "page_id",
        "url",
        "text",
        "n_chars",
    ]
