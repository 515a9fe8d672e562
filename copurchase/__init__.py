"""Co-purchase analytics on Spark.

Loads retail line items, profiles them, groups them into baskets, mines
frequent itemsets, derives association rules and recommends products, all as
DataFrame -> DataFrame operators that Spark plans and runs at scale.

Layout:

* ``sources``    readers, cleaning, loading and CSV export
* ``functions``  column expressions shared by operators (labels, sets, hashing)
* ``operators``  DataFrame operators (baskets, profiling, mining, rules, ...)
* ``plans``      end-to-end jobs over a folder of tables
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
