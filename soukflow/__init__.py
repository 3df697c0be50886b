"""soukflow: e-commerce event landing and warehouse jobs on Spark.

Vendors deliver daily JSONL event files and a legacy system exported JSON
arrays.  The jobs in this package land both in one deduplicated raw event
log, reconcile the vendors' drifting payload shapes, build order, payment,
refund and shipment facts, a calendar, daily revenue rollups, currency
conversion to NGN and data-quality audits.  Every job is a DataFrame
transformation, so Catalyst plans it and executors run it.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
