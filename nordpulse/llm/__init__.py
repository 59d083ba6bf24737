"""Preparing text corpora for language-model training, as Spark jobs.

Every module holds one operator with a general interface (``DataFrame`` in,
``DataFrame`` out) and a function of ``(spark, base)`` that applies it to the
tables below ``base``.  ``corpus_pipeline.py`` at the top of the repository
chains operators into a run over ``documents``.
"""
