"""ledgerlift: repayment-ledger analytics on Spark.

The library rolls instalment-loan transactions up into per-account behaviour
features, profiles and cleans those tables, reports portfolio outcomes, and
trains, evaluates and applies ``pyspark.ml`` models that estimate whether an
account will be paid off and how long that takes.

Every function takes and returns Spark DataFrames; nothing is collected to the
driver except small vocabularies, metrics and fitted models.
"""

__version__ = "0.1.0"
