"""ledgerloom: a Spark warehouse for retail sales and national GDP.

Raw CSV extracts, country-service JSON and encyclopedia pages are turned into a
star schema (bronze → silver → gold), a Type 2 GDP history, and reports that
set sales beside national output.  Every step is a DataFrame transformation, so
Catalyst plans it and the work is spread over the cluster.
"""

__version__ = "0.1.0"
