"""Domain jobs: one module per subject, each a set of DataFrame plans.

Functions taking ``(spark, base)`` read the input tables below ``base`` and
return the job's result; the other functions take and return DataFrames so
batch jobs and streaming micro-batches share them.
"""
