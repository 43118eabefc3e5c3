"""tableaudit: data-quality checks and table reconciliation on Spark.

Every check is a lazy DataFrame transformation built from native Spark
expressions. A rule is a boolean ``Column``; the offending rows and the
summary counts are both derived from it, so they can never disagree.
Nothing here collects data rows to the driver, prints, or stops the session.

Sub-packages:

* ``functions`` - the value rules (numeric text, length, shapes, key forms).
* ``operators`` - checks, summaries, key differences, cell comparison,
  profiles, duplicate detection and area-hierarchy resolution.
* ``sources``   - readers for Parquet, CSV, JSON, text, catalog, JDBC and
  ``.xlsx`` workbooks (decoded on executors), plus the result sinks.
* ``plans``     - the end-to-end jobs over the site and area tables.
* ``streaming`` - the same checks as Structured Streaming queries.
"""

__version__ = "0.1.0"
