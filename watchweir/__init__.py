"""Security-event analytics and multi-topic message archiving on Apache Spark."""

from watchweir.session import build_session

__all__ = ["build_session"]
