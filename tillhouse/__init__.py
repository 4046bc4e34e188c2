"""Load, audit, analyse and re-export cash-register transaction files with Apache Spark."""

__version__ = "0.1.0"
