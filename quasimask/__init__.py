"""quasimask: k-anonymity and l-diversity releases of personal records on Spark.

The library masks direct identifiers, coarsens quasi-identifiers along
generalisation hierarchies, enforces k-anonymity and l-diversity by local
recoding or by full-domain generalisation with suppression, and measures
what each release keeps.  Every operator takes and returns DataFrames and
runs on built-in Spark operators.
"""

__version__ = "0.1.0"
