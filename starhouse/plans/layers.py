"""The warehouse's layers as compositions of DataFrames, by profile.

``bronze`` holds staged sources, ``silver`` the star, ``gold`` the cleansed
star and the marts. The functions here only compose DataFrames; the loads in
``starhouse.plans.refresh`` write them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starhouse.operators import cleanse, marts, star

STAR_TABLES = ("dimcustomer", "dimemployee", "dimproduct", "dimdate", "factsales")
MART_TABLES = (
    "customer_churn90",
    "customer_lifetime_value",
    "employee_sales_performance",
    "product_trends",
    "profit",
)


def _same(df: DataFrame) -> DataFrame:
    return df


@dataclass(frozen=True)
class Profile:
    """How a profile cleanses the star before the marts see it."""

    name: str
    clean_customer: Callable[[DataFrame], DataFrame]
    clean_employee: Callable[[DataFrame], DataFrame]
    clean_product: Callable[[DataFrame], DataFrame]
    clean_fact: Callable[[DataFrame], DataFrame]


ALL_SALES = Profile(
    name="all_sales",
    clean_customer=cleanse.clean_customer,
    clean_employee=cleanse.clean_employee,
    clean_product=_same,
    clean_fact=cleanse.clean_fact,
)

REP_SALES = Profile(
    name="rep_sales",
    clean_customer=cleanse.clean_customer,
    clean_employee=cleanse.clean_employee_rep,
    clean_product=cleanse.clean_product_rep,
    clean_fact=cleanse.clean_fact_rep,
)

PROFILES = {p.name: p for p in (ALL_SALES, REP_SALES)}


class LazyFrames(Mapping[str, DataFrame]):
    """Named DataFrames built on first access, each once.

    A layer is a set of such definitions; a job that needs one table builds
    only that table and the tables it depends on.
    """

    def __init__(self, definitions: Mapping[str, Callable[[], DataFrame]]):
        self._definitions = dict(definitions)
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._definitions[name]()
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._definitions)

    def __len__(self) -> int:
        return len(self._definitions)


def build_star(bronze: Mapping[str, DataFrame]) -> LazyFrames:
    """The star from bronze tables, keyed by silver table name."""
    return LazyFrames({
        "dimcustomer": lambda: star.dim_customer(
            bronze["customer"], bronze["person"], bronze["entity_address"],
            bronze["address"], bronze["state"],
        ),
        "dimemployee": lambda: star.dim_employee(
            bronze["employee"], bronze["current_department"], bronze["person"],
            bronze["entity_address"], bronze["address"], bronze["state"],
        ),
        "dimproduct": lambda: star.dim_product(
            bronze["product"], bronze["current_cost"], bronze["english_description"]
        ),
        "dimdate": lambda: bronze["datetable"],
        "factsales": lambda: star.fact_sales(
            bronze["order_header"], bronze["order_detail"], bronze["product"],
            bronze["customer"],
        ),
    })


def cleanse_star(silver: Mapping[str, DataFrame], profile: Profile = ALL_SALES) -> LazyFrames:
    """The cleansed star of ``profile``; the date dimension passes unchanged."""
    return LazyFrames({
        "dimcustomer": lambda: profile.clean_customer(silver["dimcustomer"]),
        "dimemployee": lambda: profile.clean_employee(silver["dimemployee"]),
        "dimproduct": lambda: profile.clean_product(silver["dimproduct"]),
        "dimdate": lambda: silver["dimdate"],
        "factsales": lambda: profile.clean_fact(silver["factsales"]),
    })


def build_marts(gold: Mapping[str, DataFrame]) -> LazyFrames:
    """The five business marts over a cleansed star, keyed by table name."""
    return LazyFrames({
        "customer_churn90": lambda: marts.customer_churn(gold["factsales"], gold["dimcustomer"]),
        "customer_lifetime_value": lambda: marts.customer_lifetime_value(gold["factsales"]),
        "employee_sales_performance": lambda: marts.employee_sales_performance(
            gold["factsales"], gold["dimemployee"]
        ),
        "product_trends": lambda: marts.product_trends(gold["factsales"], gold["dimproduct"]),
        "profit": lambda: marts.profit(gold["factsales"]),
    })


class InMemoryStar:
    """Bronze, silver, gold and marts of one profile as DataFrames, unwritten.

    Tables are built on first use from the sources, so a job touches only the
    sources it needs, and Catalyst sees the whole plan from the source scans
    and prunes every column the result does not use.
    """

    def __init__(self, sources: Mapping[str, DataFrame], profile: Profile = ALL_SALES):
        from starhouse.operators.staging import stage_all

        self.profile = profile
        self.bronze = stage_all(sources)
        self.silver = build_star(self.bronze)
        self.gold = cleanse_star(self.silver, profile)
        self._marts = build_marts(self.gold)

    def marts(self) -> LazyFrames:
        return self._marts
