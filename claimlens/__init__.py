"""claimlens: prescription-claims reporting on Spark.

Reads a city dimension and a prescription-claims fact, cleans both, builds
the city and top-prescriber reports and a set of analytical and data-quality
queries, and delivers reports to files, dated catalog tables, JDBC databases
and timestamped snapshots. Everything is expressed with the DataFrame API so
Catalyst and adaptive execution plan it for the cluster at hand.
"""

__version__ = "0.1.0"
