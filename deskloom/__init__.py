"""Support-ticket and customer-meeting analytics on Apache Spark."""

__version__ = "0.1.0"
