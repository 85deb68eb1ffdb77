"""Jobs over a folder of news tables, each a function of ``(spark, data_dir)``."""
