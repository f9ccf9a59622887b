"""campusflow: college back-office analytics as Spark jobs.

Accounts payable registers, vendor spend, sponsored-student rosters, transit
pass exports and course-site account consolidation, written as DataFrame
transformations that Catalyst plans and Spark runs at any scale.

Packages:

* ``campusflow.sources`` - declared schemas, table readers, JDBC reads and sinks.
* ``campusflow.functions`` - column expressions for the business rules
  (fund labels, title case, money masks, pass numbers, ...).
* ``campusflow.operators`` - DataFrame-to-DataFrame building blocks.
* ``campusflow.plans`` - runnable jobs ``(spark, location, **params)`` that read
  the tables under ``location`` and return a result DataFrame.
* ``campusflow.streaming`` - Structured Streaming jobs over registration
  events and ledger transactions.
"""

__version__ = "0.1.0"
