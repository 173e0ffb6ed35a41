"""Column expressions shared by the jobs: periods, amounts, keys, tax ids, text and URLs.

All but two are built from Spark's native functions and run inside whole-stage
code generation. ``name_key`` (Unicode compatibility folding) and ``resolve_url``
(RFC 3986 reference resolution) have no native equivalent and are Arrow-batched
pandas UDFs.
"""
