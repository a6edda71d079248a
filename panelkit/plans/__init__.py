"""End-to-end jobs. Functions named after a job take ``(spark, tables_dir)``."""
