"""Sales, demographic and bank account analytics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from watchweir.functions.numbers import is_finite
from watchweir.functions.times import utc_date
from watchweir.operators.quantiles import median, with_ranks
from watchweir.operators.ranking import top_k_per_group
from watchweir.operators.rows import deduplicate_by_id
from watchweir.vocabulary import COMPLETED, TAX_RATE

MONEY_TOTAL_TYPE = "decimal(20,2)"


def compute_sale_amounts(
    subtotal: Column, tax_rate: float = TAX_RATE
) -> dict[str, Column]:
    """Return subtotal, tax and total columns as unrounded doubles.

    The total uses a single multiplication rather than subtotal plus tax, to match the exact double in existing messages.
    """
    return {
        "subtotal": subtotal,
        "impuesto": subtotal * tax_rate,
        "total": subtotal * (1 + tax_rate),
    }


def with_sale_totals(sales: DataFrame, tax_rate: float = TAX_RATE) -> DataFrame:
    """Add ``subtotal``, ``impuesto`` and ``total`` columns to a batch or streaming sales DataFrame."""
    return sales.withColumns(
        compute_sale_amounts(col("cantidad") * col("precio_unitario"), tax_rate)
    )


def filter_completed_sales(sales: DataFrame) -> DataFrame:
    """Return the sales that count as revenue: completed, with a non-null quantity and a finite price."""
    return sales.filter(
        (col("estatus") == COMPLETED)
        & col("cantidad").isNotNull()
        & is_finite("precio_unitario")
    )


def top_products_by_category(sales: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` products per category by units sold, with tax-inclusive revenue and distinct buyers."""
    completed_sales = deduplicate_by_id(
        filter_completed_sales(sales).filter(col("producto").isNotNull()),
        "id_venta",
        "categoria",
        "producto",
        "cliente",
        "cantidad",
        "precio_unitario",
    )
    product_totals = (
        with_sale_totals(completed_sales)
        .groupBy("categoria", "producto")
        .agg(
            F.sum("cantidad").alias("units"),
            F.sum("total").alias("revenue"),
            count_distinct("cliente").alias("buyers"),
        )
    )
    ranked = top_k_per_group(product_totals, ["categoria"], "units", ["producto"], k)
    return ranked.select(
        "categoria", "position", "producto", "units", "revenue", "buyers"
    )


def people_demographics(people: DataFrame) -> DataFrame:
    """Compute registration counts and mean and exact median income by city, ten-year age band and gender."""
    keys = ["ciudad", "age_band", "genero"]
    age_band = when(col("edad").between(18, 80), col("edad") - col("edad") % 10).alias(
        "age_band"
    )
    cents = (col("ingreso_mensual") * 100).cast("long").alias("cents")
    histogram = (
        deduplicate_by_id(people, "id_persona", "ciudad", age_band, "genero", cents)
        .groupBy(*keys, "cents")
        .count()
    )
    income_count = F.sum(when(col("cents").isNotNull(), col("count")))
    total_cents = F.sum(col("cents").cast("decimal(12,0)") * col("count")).cast(
        "double"
    )
    return (
        with_ranks(histogram, keys, "cents", "count")
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("registrations"),
            (total_cents / (income_count * 100)).alias("mean_income"),
            (median("cents") / 100).alias("median_income"),
        )
    )


def account_daily_flows(transactions: DataFrame) -> DataFrame:
    """Compute inflow, outflow and running balance per account and UTC day from approved transactions."""
    approved = deduplicate_by_id(
        transactions.filter("aprobada").dropna(subset=["fecha", "monto"]),
        "id_trx",
        "cuenta_origen",
        "cuenta_destino",
        "monto",
        utc_date("fecha").alias("flow_date"),
    )
    ledger_entries = approved.unpivot(
        ["flow_date", "monto"], ["cuenta_origen", "cuenta_destino"], "side", "account"
    )

    def sum_amounts(side: str) -> Column:
        return F.sum(when(col("side") == side, col("monto")).otherwise(0)).cast(
            MONEY_TOTAL_TYPE
        )

    daily_flows = (
        ledger_entries.filter(col("account").isNotNull())
        .groupBy("account", "flow_date")
        .agg(
            sum_amounts("cuenta_destino").alias("inflow"),
            sum_amounts("cuenta_origen").alias("outflow"),
            count("*").alias("movements"),
        )
    )
    # Pre-aggregating limits each window partition to one row per day, regardless of the account's transaction volume.
    balance = F.sum(col("inflow") - col("outflow")).over(
        Window.partitionBy("account").orderBy("flow_date")
    )
    return daily_flows.withColumn("balance", balance.cast(MONEY_TOTAL_TYPE))
