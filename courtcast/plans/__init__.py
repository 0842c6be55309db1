"""Predefined queries over a directory of typed tables. Each takes `(spark, tables_dir)` and returns a DataFrame.

Queries that write output also accept `output_dir`, which defaults to a new directory in the shared checkpoint
location. Queries expressible in plain SQL have a reference `.sql` file alongside them, which the tests compare against.
"""
