"""Scalar and aggregate expressions.

Each function takes Spark SQL expression strings and returns one for use in `selectExpr`, `where` or
`functions.expr`. The expressions use only built-in functions, so they support whole-stage code generation.
"""
