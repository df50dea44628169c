"""ledgerloom: recurring analytical reports on Spark.

Extract tables, analyse them with DataFrame operators, SQL or Python steps,
assemble multi-sheet reports, write them as ``.xlsx`` workbooks from the
executors, and refresh them by hour, day or week.

Subpackages:

* ``functions``  column expressions (money sums, calendar, text clean-up)
* ``operators``  DataFrame -> DataFrame building blocks
* ``sources``    extracts from files, JDBC and workbooks
* ``sinks``      report rows and the workbook writer
* ``streaming``  Structured Streaming refresh jobs
* ``plans``      the report jobs themselves, each ``(spark, folder)``
"""

__version__ = "0.1.0"
