"""Jobs over the monitoring tables.

Each public function takes ``(spark, folder)``, where ``folder`` holds one Parquet
table per name (``specimens.parquet``, ``scoring_log.parquet``, ...), and returns
a DataFrame; the jobs that persist results write below the shared folder.
"""
