"""claimsight: Spark jobs for cleaning, completing and searching insurance-claim tables.

Layout: ``functions`` (column expressions), ``operators`` (DataFrame to
DataFrame building blocks), ``sources`` (reading and storing tables),
``streaming`` (continuous jobs) and ``plans`` (the jobs, each a function of
a Spark session and a data folder). Rules and vocabularies live in
``presets``.
"""

__version__ = "0.1.0"
