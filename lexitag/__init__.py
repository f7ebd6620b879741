"""lexitag: tag free-text product names with the dictionary entries they contain.

The library gathers raw names from any number of tables, turns them into
matching keys, skips keys that earlier runs already handled, pairs every new
key with each dictionary entry it contains, and publishes the result as a
versioned lookup table.  All heavy work is expressed as Spark DataFrame
plans, so it scales with the cluster.
"""

__version__ = "0.1.0"
