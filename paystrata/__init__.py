"""Payment data quality and fraud analytics on Spark.

Daily CSV files are processed into a Bronze table of raw rows, a Silver table of validated and scored payments and a
Gold table of daily fraud metrics. Reports, quality checks, fraud detectors, streams and models run on those tables.
"""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
