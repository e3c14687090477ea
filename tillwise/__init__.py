"""Loyalty-card analytics on PySpark, from point-of-sale file ingestion to personalized offers."""

from tillwise.session import build_session
from tillwise.sources.dataset import RetailData

__all__ = ["RetailData", "build_session"]
