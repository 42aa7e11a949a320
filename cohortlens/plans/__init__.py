"""Analysis jobs.  Each job is ``job(spark, data_dir)`` over a study folder and returns a DataFrame."""
