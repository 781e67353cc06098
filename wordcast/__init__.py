"""wordcast: forecast a daily numeric series from the words of a dated text corpus, on Spark.

The package is a set of DataFrame-to-DataFrame functions:

- ``sources``   declared-schema readers, cleaning/quarantine ingest and writers
- ``functions`` column expressions (tokenizer, date parsing, hashing sample, F-test p-value)
- ``operators`` aggregations, series windows, feature selection, models and evaluation
- ``plans``     end-to-end jobs that compose the operators over a folder of input tables
- ``streaming`` incremental and Structured Streaming maintenance of the derived tables
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
