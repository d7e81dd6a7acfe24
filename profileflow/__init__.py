"""profileflow: PySpark jobs for a user-profile feed.

Validation and curation of nested JSON profiles, encrypted history and analytics stores,
reports, approximate sketches and Structured Streaming, all on built-in Spark expressions.
"""

__version__ = "0.1.0"
