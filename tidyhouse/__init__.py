"""tidyhouse: turn dirty customer, order and event extracts into trustworthy warehouse tables.

The library is a set of Spark DataFrame transformations:

* ``sources``   read landing tables and warehouse tables with declared schemas, and write results;
* ``functions`` column expressions that normalize and parse delivered text;
* ``operators`` generic table operators: rule tagging, keep-last deduplication, keyed merges,
  sales metrics;
* ``plans``     the table-level jobs (cleaning, loading, marts, quality and analytics reports);
* ``streaming`` the same jobs fed by Structured Streaming micro-batches.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
