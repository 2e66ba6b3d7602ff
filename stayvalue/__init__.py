"""Hotel prices and the cash value of loyalty points, computed on Spark."""

from stayvalue.session import build_session
from stayvalue.sources.warehouse import Warehouse
from stayvalue.valuation import Rules, Valuation

__all__ = ["Rules", "Valuation", "Warehouse", "build_session"]
