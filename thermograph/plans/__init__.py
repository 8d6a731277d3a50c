"""Modeled tables and named queries.

Every public query here is a function of ``(spark, folder, **parameters)`` that reads the raw tables
of ``folder`` (see :class:`thermograph.sources.RawTables`) and returns a DataFrame. The modeled and
clean tables are recomputed from the raw ones inside each query's plan, so Catalyst sees one plan
from the Parquet scans to the result and prunes and pushes down across all of it.
"""
