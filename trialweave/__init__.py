"""Keep a curated compound catalog in sync with a clinical-trial feed using Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` readers and
writers, ``plans`` batch jobs and ``streaming`` incremental jobs.
"""

__version__ = "0.1.0"
