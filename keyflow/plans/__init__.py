"""The jobs. Each is a function of ``(spark, tables_folder)`` returning a DataFrame."""
