"""Fleet analytics on Spark: delivery services, staff, drones, cargo and the restaurants they supply.

The package validates and applies ordered batches of business commands, audits keys and
references across the state tables, produces fleet reports and reconciles captured result sets.
"""

__version__ = "0.1.0"
