"""Basketball shot analytics on Apache Spark."""

from shotlake.lake import Lake
from shotlake.session import build_session
from shotlake.sources.store import Store

__all__ = ["Lake", "Store", "build_session"]
