"""vitrine: a Spark-native ELT and analytics library for an online shop.

Landed snapshots of web events, accounts, catalog, orders, order items, stock
units and fulfillment centers are cleaned into silver tables, modelled as a
star schema with type 2 dimensions, and turned into behaviour, sales,
fulfillment and data-quality reports. Every step is a DataFrame function, so
Catalyst plans and distributes all of the work.
"""

__version__ = "0.1.0"
