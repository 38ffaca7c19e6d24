"""Reports for finance, stock and production planning.

Sales and recipe lines are first reduced to one row per key, batch or month;
everything after that works on catalogue-sized tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions.numeric import to_cents
from dimforge.operators.dedup import latest_per_key
from dimforge.operators.ranking import running_totals
from dimforge.plans.incremental import sales_merge_order

HISTORY_MONTHS = 12


def revenue_restatements(sales_rows: DataFrame, batches: Sequence[int]) -> DataFrame:
    """How every batch changed each quarter's revenue.

    ``sales_rows`` are the rows the batch merge works on, ``batches`` all batch
    numbers. A line's versions are its best row of each batch; a version counts
    from its own batch until the next one replaces it. So each version adds one
    entry to its quarter and takes the replaced one out of its own, and the
    running sums of these entries give the state after each batch without
    rebuilding it.
    """
    versions = latest_per_key(
        sales_rows.where(F.col("batch_number").isNotNull()), ["transaction_id", "batch_number"], sales_merge_order()
    ).select("transaction_id", "batch_number", "transaction_year_quarter", "amount_dollars")
    line = Window.partitionBy("transaction_id").orderBy("batch_number")
    versions = versions.withColumns(
        {
            "first": F.row_number().over(line) == 1,
            "earlier_amount": F.lag("amount_dollars").over(line),
            "replaced_in": F.lead("batch_number").over(line),
            "cents": F.coalesce(to_cents("amount_dollars"), F.lit(0)),
        }
    )
    corrected = ~F.col("first") & ~F.col("amount_dollars").eqNullSafe(F.col("earlier_amount"))

    def entry(batch, lines, cents, new, fixed):
        return F.struct(
            batch.cast("int").alias("batch_number"), lines.cast("bigint").alias("lines"), cents.cast("bigint").alias("cents"),
            new.cast("bigint").alias("new_lines"), fixed.cast("bigint").alias("corrected_lines"),
        )

    zero = F.lit(0)
    added = entry(F.col("batch_number"), F.lit(1), F.col("cents"), F.col("first"), corrected)
    taken = entry(F.col("replaced_in"), F.lit(-1), -F.col("cents"), zero, zero)
    entries = versions.select(
        "transaction_year_quarter", F.explode(F.when(F.col("replaced_in").isNull(), F.array(added)).otherwise(F.array(added, taken))).alias("e")
    ).select("transaction_year_quarter", "e.*")
    keys = ["batch_number", "transaction_year_quarter"]
    changes = entries.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in entries.columns if c not in keys])
    # A quarter that a batch leaves alone is still reported: a row of zeros for each batch.
    every_batch = F.array(*[F.lit(b) for b in batches]).cast("array<int>")
    still = changes.select("transaction_year_quarter").distinct().select(
        F.explode(F.transform(every_batch, lambda b: entry(b, zero, zero, zero, zero))).alias("e"), "transaction_year_quarter"
    )
    changes = changes.unionByName(still.select("transaction_year_quarter", "e.*")).groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("lines", "cents", "new_lines", "corrected_lines")]
    )
    so_far = Window.partitionBy("transaction_year_quarter").orderBy("batch_number")
    return (
        changes.withColumns({"known": F.sum("lines").over(so_far), "total": F.sum("cents").over(so_far)})
        .where("known > 0")
        .select(
            *keys,
            F.col("known").alias("lines"),
            (F.col("total") / 100.0).alias("amount"),
            (F.col("cents") / 100.0).alias("amount_change"),
            "new_lines",
            "corrected_lines",
        )
    )


def stock_classes(
    stg_flavours: DataFrame, fct_sales: DataFrame, path: str, a_share: str = "0.80", b_share: str = "0.95"
) -> DataFrame:
    """Rank all flavours by revenue and class them A, B or C.

    A flavour belongs to class A if those ranked before it hold less than
    ``a_share`` of all revenue, to B below ``b_share``, else to C. Unsold flavours
    take part with an amount of 0. Without any revenue all are C and shares are NULL.
    The ranked table is stored at ``path``.
    """
    sold = fct_sales.groupBy("flavour_id").agg(F.coalesce(F.sum(to_cents("amount_dollars")), F.lit(0)).alias("cents"))
    listed = stg_flavours.select("flavour_id").distinct().withColumn("cents", F.lit(0).cast("bigint"))
    amounts = sold.unionByName(listed).where("flavour_id is not null").groupBy("flavour_id").agg(F.sum("cents").alias("cents"))
    ranked = running_totals(amounts, [F.desc("cents"), F.asc("flavour_id")], "cents", path)
    total = amounts.sparkSession.read.parquet(path).agg(F.sum("cents")).scalar()

    def below(share: str) -> Column:
        return F.col("before").cast("decimal(20,0)") < F.col("total").cast("decimal(20,0)") * F.lit(Decimal(share))

    return ranked.withColumn("total", total).select(
        "flavour_id",
        (F.col("cents") / 100.0).alias("amount"),
        F.col("position").cast("bigint").alias("sales_rank"),
        F.when(F.col("total") > 0, (F.col("before") + F.col("cents")) / F.col("total")).alias("cumulative_share"),
        F.when(F.col("total") <= 0, "C").when(below(a_share), "A").when(below(b_share), "B").otherwise("C").alias("abc_class"),
    )


def provider_dependence(fct_recipes: DataFrame, dim_ingredients: DataFrame, dim_providers: DataFrame, fct_sales: DataFrame) -> DataFrame:
    """Recipe lines, flavours and sales that depend on each provider.

    A recipe line depends on every known provider of its ingredient; lines without
    one are reported under a NULL provider. A provider's part in a flavour's sales is
    its share of the flavour's recipe lines.
    """
    supplied = (
        dim_ingredients.join(dim_providers.select("provider_id"), "provider_id", "left_semi")
        .where("ingredient_id is not null")
        .select("ingredient_id", "provider_id")
        .distinct()
    )
    lines = fct_recipes.groupBy("ingredient_id", "flavour_id").agg(F.count(F.lit(1)).alias("n"))
    used = lines.join(supplied, "ingredient_id", "left").groupBy("provider_id", "flavour_id").agg(F.sum("n").alias("n"))
    sales = fct_sales.where("flavour_id is not null").groupBy("flavour_id").agg(
        F.sum("quantity_liters").alias("liters"), F.sum(to_cents("amount_dollars")).alias("cents")
    )
    flavours = lines.groupBy("flavour_id").agg(F.sum("n").alias("all_lines")).join(sales, "flavour_id")
    share = F.col("n") / F.col("all_lines")
    per_provider = used.join(flavours, "flavour_id", "left").select(
        "provider_id",
        F.lit(None).cast("string").alias("provider_name"),
        F.col("n").alias("recipe_lines"),
        F.col("flavour_id").isNotNull().cast("bigint").alias("flavours"),
        (share * F.col("liters")).alias("liters_at_risk"),
        (share * F.col("cents") / 100.0).alias("amount_at_risk"),
    )
    # Every provider is reported, and so are the lines without one, even if there are none.
    names = dim_providers.select("provider_id", "provider_name")
    none = dim_providers.agg(F.max(F.lit(None).cast("bigint")).alias("provider_id"), F.max(F.lit(None).cast("string")).alias("provider_name"))
    measures = {"recipe_lines": "bigint", "flavours": "bigint", "liters_at_risk": "double", "amount_at_risk": "double"}
    listed = names.unionByName(none).withColumns({c: F.lit(0).cast(kind) for c, kind in measures.items()})
    return per_provider.unionByName(listed).groupBy("provider_id").agg(
        F.max("provider_name").alias("provider_name"), *[F.coalesce(F.sum(c), F.lit(0).cast(kind)).alias(c) for c, kind in measures.items()]
    )


def _months_after(day: dt.date, n: int) -> dt.date:
    years, month = divmod(day.month - 1 + n, 12)
    return dt.date(day.year + years, month + 1, 1)


def demand_forecast(sales_rows: DataFrame, cutoff: dt.date = dt.date(2024, 10, 1), horizon: int = 3) -> DataFrame:
    """Litres per flavour and month after ``cutoff`` (a month's first day), forecast and actual.

    The forecast is the flavour's monthly mean over the last year, or since its first
    sale, times one factor for all flavours. The factor is the least-squares fit of the
    same forecast made ``horizon`` months earlier to the months up to the cutoff.
    """
    lines = latest_per_key(sales_rows, ["transaction_id"], sales_merge_order()).where("flavour_id is not null and transaction_date is not null")
    day, liters = F.col("transaction_date"), F.coalesce("quantity_liters", F.lit(0))

    def sold(start: dt.date, end: dt.date):
        return F.sum(F.when((day >= F.lit(start)) & (day < F.lit(end)), liters).otherwise(0))

    def monthly_mean(end: dt.date):
        age = F.ceil(F.months_between(F.lit(end), F.trunc(F.min(day), "month")))
        return sold(_months_after(end, -HISTORY_MONTHS), end) / F.greatest(F.lit(1), F.least(F.lit(HISTORY_MONTHS), age))

    tried = _months_after(cutoff, -horizon)
    months = [_months_after(cutoff, i) for i in range(horizon)]
    flavours = lines.groupBy("flavour_id").agg(
        F.min(day).alias("first_sale"),
        monthly_mean(tried).alias("earlier_mean"),
        sold(tried, cutoff).alias("then_sold"),
        monthly_mean(cutoff).alias("mean"),
        F.array(*[F.struct(F.lit(m).alias("month"), sold(m, _months_after(m, 1)).alias("actual_liters")) for m in months]).alias("actual"),
    ).where(F.col("first_sale") < F.lit(cutoff))
    x = F.col("earlier_mean")
    factor = flavours.agg(F.try_divide(F.sum(x * F.col("then_sold")), F.sum(x * x) * horizon)).scalar()
    forecast = F.greatest(F.lit(0.0), F.col("mean") * F.coalesce(factor, F.lit(1.0)))
    return flavours.select("flavour_id", forecast.alias("forecast_liters"), F.inline("actual")).select(
        "flavour_id", "month", "actual_liters", "forecast_liters"
    )
