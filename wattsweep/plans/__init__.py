"""End-to-end plans: how the operators chain into the library's jobs and queries."""

from wattsweep.plans.run import SettlementRun

__all__ = ["SettlementRun"]
