"""starforge: a Spark-native sales warehouse.

Loads CRM and ERP extracts into a landing layer, cleanses them, builds a
sales star schema with gapless surrogate keys, and runs explorations, trend
analyses, reports and data-quality checks over it, all as DataFrame jobs.
"""

__version__ = "0.1.0"
