"""gridcast: forecast verification and grid feature jobs on Spark DataFrames.

Every public function takes and returns Spark DataFrames (or writes tables) and
leaves planning to Catalyst. The modules are grouped as:

- ``gridcast.sources``   file listings, CSV export/import, observation cache, stored tables
- ``gridcast.functions`` Column expressions (unit conversion, geodesic distance, metrics)
- ``gridcast.operators`` features, graph, windows, matching, metrics and reports
- ``gridcast.plans``     end-to-end jobs that read a folder of tables and run one query
- ``gridcast.streaming`` Structured Streaming versions of the hourly jobs
"""

__version__ = "0.1.0"
