"""Batch jobs. Each takes a SparkSession and the input locations, and returns a DataFrame.

Jobs that write tables also take an `output` directory. The `sql.py` next to each job holds an
independent reference query in DuckDB SQL, and the tests compare the two results.
"""
