"""Column-generic ``DataFrame -> DataFrame`` operators.

Operators take column names as arguments, stay lazy and never collect rows to
the Spark driver.  Text columns are compared under a collation (see
:mod:`tidyspark.functions.text`); pass ``collation=None`` for binary.
"""
