"""Jobs and reports. Each report is a DataFrame function; ``*_job(spark, tables_dir)``
wrappers read the source tables with declared schemas and run it with defaults."""
