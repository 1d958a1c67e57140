"""riskledger: a Spark-native insurance data warehouse.

Raw source extracts land in a bronze layer, are cleaned, typed and reduced to
the latest row per key in a silver layer, and are kept as a star schema with
Type 1 and Type 2 slowly changing dimensions in a gold layer.  Reports,
history analytics and data-quality checks run over those tables.

Subpackages:

* ``functions`` - column expressions that clean and parse dirty text.
* ``operators`` - generic DataFrame operators: latest row per key, upserts,
  SCD merges, version-history replay, profiling.
* ``sources`` - reading and landing files, table replacement, load marks.
* ``plans`` - the insurance table jobs, reports, checks and models.
* ``streaming`` - the bronze-to-silver file stream.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
