"""Jobs: each reads the tables of a folder and runs one report or task end to end.

Every job is a function ``(spark, tables_dir, **parameters) -> DataFrame`` whose
parameter defaults are the everyday ones; most modules also carry DuckDB SQL
that states the same result independently, used by the tests.
"""
