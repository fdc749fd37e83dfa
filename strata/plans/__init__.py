"""Composed jobs: each ``*_job(spark, source_dir)`` reads source tables from a
folder and returns a lazy DataFrame; the other functions take DataFrames."""
