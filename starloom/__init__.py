"""starloom: incremental loading of sales rows into a star schema, on Spark.

The package keeps transformations as pure ``DataFrame -> DataFrame`` functions
(``functions``, ``operators``), input and output apart (``sources``), whole
jobs as plans that wire those together against a warehouse root (``plans``),
and continuous versions of the load (``streaming``).
"""

__version__ = "0.1.0"
