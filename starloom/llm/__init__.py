"""Operators that prepare text for language-model training.

Each module holds one operator with its own general interface, and a thin
function of ``(spark, folder)`` that applies it to the whole table it is made
for. ``folder`` holds ``documents.parquet``, ``pages.parquet``,
``benchmark.parquet`` and ``labels.parquet``.
"""
