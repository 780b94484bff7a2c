"""DataFrame-to-DataFrame transformations.

Operators do not read or modify stored tables. A few materialize a small intermediate result in scratch storage.
"""
