"""Leadline: purchase-order delivery tracking on Spark.

Combines snapshots of orders, batches, shipments and bills with manually maintained tracker sheets
to compute the status, responsible party and delay of every open order line.
"""

__version__ = "0.1.0"
