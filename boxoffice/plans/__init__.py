"""Ready-made report jobs: each reads the landed tables under a root folder and returns one report.

Every job is a function of ``(spark, root)``. Parameters that a scheduler would pass (the
reporting time, version numbers, ranges) take the defaults in :mod:`boxoffice.plans.defaults`
and can be overridden by keyword.
"""
