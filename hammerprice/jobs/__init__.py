"""Entry points: one function per job, taking a session and a folder of tables.

Each function reads the Parquet tables it needs from ``folder`` (one
``<name>.parquet`` per table) and returns the job's result as a lazy
DataFrame; nothing is collected on the Spark driver.
"""
