"""promolens: retail promotion, stock and loyalty-campaign analytics on Spark.

Operators live in ``promolens.operators`` (one module per report family), table
reads and published outputs in ``promolens.sources``, multi-report jobs in
``promolens.plans`` and feed ingestion in ``promolens.streaming``. The standard
runs in ``promolens.runs`` wrap each report with the chain's usual parameters.
"""

__version__ = "0.1.0"
