"""Spark-native rebuild of three batch data-engineering jobs.

* serving: daily event CSVs become a consolidated CSV and three keyed lookup tables;
* warehouse: event and song JSON become staging tables, a songplays fact, four
  dimensions and the analytics over them;
* lake: customer, accelerometer and step-trainer landing data is promoted through
  consent-gated trusted and curated zones into a training table.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
built-ins, so Catalyst plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
