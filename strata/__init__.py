"""strata: layered (raw, bronze, silver, gold) e-commerce pipelines on Spark.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans, prunes and pushes down the whole job. Jobs that
read a folder of source tables live in :mod:`strata.plans` and
:mod:`strata.streaming`; the reusable pieces live in :mod:`strata.functions`,
:mod:`strata.operators` and :mod:`strata.sources`.
"""

__version__ = "0.1.0"
