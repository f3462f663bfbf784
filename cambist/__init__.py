"""An exchange-rate data lake with monitoring, built on Apache Spark."""

__version__ = "0.2.0"
