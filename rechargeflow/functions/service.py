"""Service-name matching, the way the log producers' consumers compare names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def same_service(name: Column, service: str) -> Column:
    """Equal ignoring letter case, with no trimming: ``' x'`` does not match ``'x'``."""
    return F.lower(name) == F.lit(service.lower())
