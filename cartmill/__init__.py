"""PySpark ingestion, data warehouse, reporting and purchase prediction for an online marketplace."""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
