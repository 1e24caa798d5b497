"""Jobs: each reads the tables under a data folder and returns the job's result DataFrame.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds ``<table>.parquet`` for the raw
borrowers, branches, loans, payments and loan_updates tables.
"""
