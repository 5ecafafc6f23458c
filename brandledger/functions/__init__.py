"""Row-level business rules, each defined once as a Spark SQL expression.

These functions take and return SQL strings for use with `where`, `selectExpr` and `named`. A
string is parsed in one JVM call, whereas a `Column` tree costs several calls per node, which adds
up to seconds for a report as wide as the scorecard. Always interpolate values through `literal`.
"""
