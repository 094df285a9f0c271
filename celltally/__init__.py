"""Celltally: a mobile-network usage warehouse and its analytics, built on PySpark."""

from celltally.selection import Selection
from celltally.session import build_session
from celltally.sources.star import Star
from celltally.sources.warehouse import Warehouse

__all__ = ["Selection", "Star", "Warehouse", "build_session"]
