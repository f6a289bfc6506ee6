"""Operational business analytics on Spark.

Plain functions over DataFrames for inventory planning, order tracking,
time-series reporting, record cleaning, reshaping, correlation analysis,
forecast tracking, quotation costing and delivery-plan auditing.  Every
operator builds a lazy plan that Spark optimises and runs at scale.
"""

__version__ = "0.1.0"
