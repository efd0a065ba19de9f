"""End-to-end jobs composed from the operators, one module per business domain.

Each module offers the pure transformations (DataFrames in, DataFrames out), a job
function that reads inputs with declared schemas and writes its layers or reports, and
ready-made queries taking ``(spark, tables_dir)`` that run the job over the raw tables
in ``tables_dir`` and return its result.
"""
