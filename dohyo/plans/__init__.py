"""End-to-end jobs. Each takes ``(spark, base_dir)`` and returns a
DataFrame; jobs that persist results write below ``spark.checkpoint.dir``.
Where SQL can state a job's result, the module also holds that SQL
(DuckDB dialect, raw tables as views) for the tests."""
