"""Scalar column functions: parsing, casting, rates and path values.

All of them build JVM-side expressions, so they stay inside whole-stage
code generation; none evaluates Python per row.
"""
