"""End-to-end jobs over a directory of Parquet tables, each defined as ``job(spark, data_dir) -> DataFrame``."""
