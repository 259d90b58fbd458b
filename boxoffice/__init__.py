"""Ticket-sales and ad-analytics jobs on Spark DataFrames.

Sub-packages:

* ``sources``   -- readers of landed raw tables and writers of versioned tables.
* ``functions`` -- column expressions that clean text, dates, numbers, links and JSON.
* ``operators`` -- table-to-table jobs: orders, versions, marts, ads, marketing,
  inventory, sheets, mail, BI measures and data quality.
* ``streaming`` -- Structured Streaming variants of the intake and mart refresh.
* ``plans``     -- ready-made jobs that read a folder of landed tables and run one report.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
