"""tagatlas: geotagged photo metadata and plain-text analytics on Spark.

The package is a set of plain functions over Spark DataFrames:

* ``functions``  column expressions (list splitting, strict number parsing)
* ``sources``    readers and writers (raw record lines, text, count tables)
* ``operators``  table operators (geocoding joins, tag and word counts, top-k,
  sketches, mining, clustering, classification)
* ``plans``      whole queries and jobs built from the operators
* ``streaming``  Structured Streaming versions of the counting jobs
* ``cli``        command line for the whole top-tags and word-count jobs
"""

__version__ = "0.1.0"
