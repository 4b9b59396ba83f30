"""Tenants: regional source systems, each of which owns a list of countries."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.numeric import sum_money
from ebbwatch.operators.columns import require_columns
from ebbwatch.runtime import collect_bounded
from ebbwatch.schemas import TENANT_CONFIG_SCHEMA

MAX_TENANT_COUNTRIES = 10_000

# One DataFrame per tenant, or a single DataFrame with a ``tenant`` column.
TenantInputs = Mapping[str, DataFrame] | DataFrame


def explode_tenant_countries(config: DataFrame) -> DataFrame:
    """Explode each tenant's space-separated countries into rows; an empty list yields a null."""
    countries = F.array_distinct(F.array_remove(F.split("countries", " "), ""))
    return config.select(
        "tenant", "route_order", F.explode_outer(countries).alias("country")
    )


@dataclass(frozen=True)
class Tenants:
    """Tenant-to-country mapping. A country's reports are routed to the first tenant that lists it.

    The lists are configuration, so they become literal predicates pushed down to the file scan.
    Country matching is exact and sensitive to case and whitespace.
    """

    countries: Mapping[str, Sequence[str]]

    @classmethod
    def from_config(cls, config: DataFrame) -> "Tenants":
        """Read a configuration table, ordering the tenants by ``route_order`` and then name."""
        pairs = explode_tenant_countries(
            require_columns(config, TENANT_CONFIG_SCHEMA, "tenant configuration")
        )
        rows = collect_bounded(pairs, MAX_TENANT_COUNTRIES, "tenant countries")
        countries: dict[str, list[str]] = {}
        for row in sorted(rows, key=lambda row: (row.route_order, row.tenant)):
            countries.setdefault(row.tenant, []).extend(
                [row.country] if row.country else []
            )
        return cls(countries)

    @property
    def names(self) -> list[str]:
        """Tenant names in routing order."""
        return list(self.countries)

    @property
    def routes(self) -> dict[str, str]:
        """Mapping from each country to the tenant that receives its reports."""
        reversed_items = reversed(list(self.countries.items()))
        return {
            country: tenant
            for tenant, countries in reversed_items
            for country in countries
        }

    def routed_to(self, tenant: str) -> list[str]:
        """Return the countries whose reports are routed to ``tenant``."""
        return [
            country
            for country, route_tenant in self.routes.items()
            if route_tenant == tenant
        ]

    def owns_row(self) -> Column:
        """Return a predicate that checks whether a row's ``tenant`` owns its ``country``."""
        is_owned = F.lit(False)
        for tenant, countries in self.countries.items():
            is_owned |= (F.col("tenant") == tenant) & F.col("country").isin(
                list(countries)
            )
        return is_owned

    def receiver(self, country: Column) -> Column:
        """Return the tenant that receives reports for ``country``, or null if it is unlisted."""
        cases = [
            F.when(country.isin(self.routed_to(name)), name) for name in self.names
        ]
        return F.coalesce(*cases, F.lit(None).cast("string"))


def filter_by_tenant_ownership(df: DataFrame, tenants: Tenants) -> DataFrame:
    """Drop misfiled or copied rows whose tenant does not own their country."""
    return df.where(tenants.owns_row())


def union_tenants(tenant_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, adding a ``tenant`` column; missing columns become null."""
    if not tenant_dfs:
        raise ValueError("there is no tenant table to stack")
    tagged_dfs = [
        df.drop("tenant").select(F.lit(tenant).alias("tenant"), "*")
        for tenant, df in tenant_dfs.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def validate_and_union_inputs(
    inputs: TenantInputs, schema: str, input_name: str, optional: Collection[str] = ()
) -> DataFrame:
    """Validate job inputs against ``schema`` and return one DataFrame with a ``tenant`` column."""
    if isinstance(inputs, DataFrame):
        return require_columns(inputs, f"tenant string, {schema}", input_name, optional)
    validated_dfs = {
        tenant: require_columns(df, schema, f"{input_name} of {tenant}", optional)
        for tenant, df in inputs.items()
    }
    return union_tenants(validated_dfs)


def audit_tenant_ownership(lines: DataFrame, tenants: Tenants) -> DataFrame:
    """Aggregate lines and amounts by tenant and country, marked as owned, misfiled or unlisted."""
    country = F.coalesce("country", F.lit("")).alias("country")
    totals = lines.groupBy("tenant", country).agg(
        F.count("*").alias("line_count"), sum_money("amount").alias("amount")
    )
    route_tenant = tenants.receiver(F.col("country"))
    status = (
        F.when(tenants.owns_row(), "owned")
        .when(route_tenant.isNotNull(), "misfiled")
        .otherwise("unlisted")
    )
    return totals.select(
        "tenant",
        "country",
        status.alias("status"),
        route_tenant.alias("route_tenant"),
        "line_count",
        "amount",
    )
