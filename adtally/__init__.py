"""Spark-native analytics for display-ad creatives, from tracker log ingestion to bidder parameter publishing."""

from adtally.settings import Settings

__all__ = ["Settings"]
