"""Reports and jobs, grouped by department. Each takes a SparkSession and an input directory and returns a DataFrame.

``settings`` holds the dates and business rules. Jobs also take a ``target``, the directory or ``OutputStore`` to
publish to, and return their main output read back from storage. Without a target they use a temporary directory.

The accompanying ``.sql`` files define equivalent queries in plain DuckDB SQL; see ``statements``.
"""
