"""Scalar functions.

Unless noted otherwise, these functions take and return Spark SQL expression strings, which can be
passed to ``selectExpr``, ``where`` or ``functions.expr`` and are evaluated in the JVM.
"""
