"""Spark SQL expression builders.

Expressions are composed as SQL strings, so this package's wide projections take one JVM call
instead of thousands. None of them depends on the session time zone or ANSI mode.
"""
