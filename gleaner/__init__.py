"""gleaner: Spark jobs that turn a business-directory harvest into tables.

See README.md; every named job is a function of (spark, folder) in
:mod:`gleaner.plans.catalog`.
"""
