"""Scalar SQL expression builders.

Unless stated otherwise they take and return Spark SQL expression strings, ready for ``selectExpr``,
``where`` or ``F.expr``. Reports repeat an expression for up to twenty measures, and a string reaches the
JVM in one call, whereas a ``Column`` tree needs several calls per node.
"""
