"""carestar: a Spark-native billing warehouse for multi-hospital healthcare data.

Raw hospital extracts, procedure and diagnosis code sets, a provider registry and claim
files are landed as bronze Parquet, conformed into silver tables that keep type 2 history
and quarantine flags, and published as a gold star schema (six dimensions and one
transaction fact). Every step is a DataFrame transformation that Spark plans and runs;
see README.md for the layout.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
