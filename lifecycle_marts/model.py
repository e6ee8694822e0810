"""The modelled layer of one load: staged tables, dimension and facts, built lazily."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from lifecycle_marts.operators.models import dim_customer, fct_marketing_event, fct_order
from lifecycle_marts.operators.staging import stage_customers, stage_marketing_events, stage_orders
from lifecycle_marts.sources.tables import SourceSet


@dataclass(frozen=True)
class LifecycleModel:
    """Staged tables and the star schema derived from one set of raw sources."""

    raw: SourceSet

    @cached_property
    def customers(self) -> DataFrame:
        return stage_customers(self.raw.customers)

    @cached_property
    def orders(self) -> DataFrame:
        return stage_orders(self.raw.orders)

    @cached_property
    def events(self) -> DataFrame:
        return stage_marketing_events(self.raw.marketing_events)

    @cached_property
    def dim(self) -> DataFrame:
        return dim_customer(self.customers)

    @cached_property
    def fct_order(self) -> DataFrame:
        return fct_order(self.orders)

    @cached_property
    def fct_event(self) -> DataFrame:
        return fct_marketing_event(self.events)
