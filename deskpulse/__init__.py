"""deskpulse: service-level analytics for IT support tickets on Apache Spark.

The package loads raw ticket exports, profiles their quality, cleans and
deduplicates them, recomputes each ticket's resolution time against its
service-level target, and reports breach rates. Every step is a DataFrame
transformation built from Spark's own functions, so the same code runs on a
laptop and on a cluster.

Layout:
  functions/  column expressions (text folding, lenient casts, date parsing, rates)
  sources/    readers and writers (exports, staged tables, CSV reports)
  operators/  DataFrame -> DataFrame steps (profiling, cleaning, reports, audit trail)
  plans/      whole jobs that read tables from a folder and chain the operators
  streaming/  Structured Streaming jobs over the delta feed and the audit stream
"""

__version__ = "0.1.0"
