"""tenantfold: consolidate two deployments' tables and look after large tables with Spark.

The package is organised by what the code does:

* ``functions``  -- column expressions (token lists, embedded keys, ticket times)
* ``operators``  -- DataFrame to DataFrame steps (keys, names, dimensions, dedupe, ids, changes, schema)
* ``sources``    -- reading and writing table folders (periods, layout, snapshots, a small versioned store)
* ``plans``      -- end-to-end jobs over a dataset folder (tenant merge, retention, cleansing, reports)
* ``streaming``  -- Structured Streaming versions of the ingest and cleansing jobs
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
