from credspark.llm.storage import arrow_uri, open_folder


def test_paths_as_spark_names_them(tmp_path):
    assert arrow_uri("s3a://bucket/a b") == "s3://bucket/a b"
    assert arrow_uri("dbfs:/shared/x") == arrow_uri("dbfs:///shared/x") == "/dbfs/shared/x"
    assert arrow_uri("hdfs://name/s3a://x") == "hdfs://name/s3a://x"
    for path in (str(tmp_path), f"file://{tmp_path}"):
        assert open_folder(path)[1] == str(tmp_path)
