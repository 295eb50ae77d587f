"""Predefined queries and jobs that run against a warehouse folder.

Every public function in the topic modules takes `(spark, warehouse)` and returns a DataFrame.
Functions that write data use a new folder under `spark.checkpoint.dir`. Functions that fit tree
models take a `learner`, which defaults to the full-size preset.

Each `<topic>_sql` module defines equivalent queries in DuckDB SQL as an independent check.
"""
