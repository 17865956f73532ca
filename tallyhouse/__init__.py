"""Data warehouse modelling on PySpark.

``functions`` contains column expressions, ``operators`` contains schema-agnostic transformations
built on them, and ``sources`` handles all storage I/O. ``plans`` and ``streaming`` compose these
into the batch and streaming jobs of a warehouse for basketball league and website data.
"""

__version__ = "0.1.0"
