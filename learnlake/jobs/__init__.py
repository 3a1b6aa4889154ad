"""Runnable jobs.  Each takes ``(spark, data_dir)``, reads the raw tables in ``data_dir`` and
returns a DataFrame; jobs that maintain tables write them under the session's lake folder and
return what they read back."""
