"""Workforce analytics on Spark.

Typed HR warehouse tables (departments, employees, projects, salary history,
timesheets), their constraint checks and reports, plus DataFrame jobs over a
catalog inventory of warehouse objects and over a corpus of SQL release
scripts.  Every job is a plain function from DataFrames to a DataFrame built
from Spark's own expressions, so Catalyst plans it and it scales with the
cluster.

Layout:

* ``functions``  -- column expressions (names, rounding, dates, SQL text).
* ``operators``  -- DataFrame-to-DataFrame building blocks and analyses.
* ``sources``    -- readers for the raw extracts and text files, and the
  typed warehouse tables (create, replace, append, views, loads).
* ``plans``      -- end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming``  -- Structured Streaming jobs over arriving timesheets.
"""

__version__ = "0.1.0"
