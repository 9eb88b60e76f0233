"""martforge: a Spark-native retail lakehouse.

Raw customer, product, stock and sales feeds are fingerprinted and merged
into a bronze layer, cleaned into a typed silver layer and joined into gold
marts (enriched sales, stock availability, unsold products). Sale requests
from the order form are validated, priced and numbered in bulk. Every job is
a lazy DataFrame plan; I/O happens at the edges. Jobs live in
``martforge.jobs`` (``python -m martforge --list`` shows them).
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
