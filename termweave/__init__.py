"""termweave: inverted indexes over tab-separated social posts, on Spark.

Feed lines are validated, tokenized at Unicode word boundaries, lower-cased,
stop-filtered and stemmed, counted per term and document, and turned into
posting lists ordered most frequent first, as DataFrames or as sorted,
sharded text files.  Every step is a DataFrame transformation made of
built-in Spark expressions.

Subpackages: ``functions`` (column expressions), ``sources`` (line tables,
text files, parsers and sinks), ``operators`` (analysis and posting
operators), ``plans`` (end-to-end jobs and queries over a data folder) and
``streaming`` (incremental versions of the jobs)."""

__version__ = "0.1.0"
