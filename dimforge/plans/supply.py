"""Purchasing reports along the supply chain: what sales need, and which providers everything hangs on."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = {"raw_material": ("raw_material_id", "raw_material_pct"), "ingredient": ("ingredient_id", "ingredient_pct")}
RESTART, SETTLED, STEPS = 0.15, 1e-5, 4


def component_requirements(sales_rows: DataFrame, fct_recipes: DataFrame) -> DataFrame:
    """Litres of each raw material and ingredient that the litres sold in each quarter need.

    sales_rows holds each transaction once. A flavour's litres are made in equal parts by its recipe
    lines. What a flavour needs of each component per litre is the same in every quarter, so
    recipe lines are summed up before they meet the sales.
    """
    sold = sales_rows.where("flavour_id is not null and transaction_year_quarter is not null")
    sold = sold.groupBy("flavour_id", "transaction_year_quarter").agg(F.coalesce(F.sum("quantity_liters"), F.lit(0)).alias("liters"))
    lines = fct_recipes.where("flavour_id is not null")
    yields = F.when(F.col("yield_percentage") > 0, F.col("yield_percentage") / 100.0).otherwise(1.0)
    parts = F.array(
        *[
            F.struct(F.lit(kind).alias("component_type"), F.col(key).alias("component_id"), F.coalesce(F.col(share) / yields, F.lit(0.0)).alias("need"))
            for kind, (key, share) in COMPONENTS.items()
        ]
    )
    needs = lines.select("flavour_id", F.explode(parts).alias("part")).select("flavour_id", "part.*").where("component_id is not null")
    needs = needs.groupBy("flavour_id", "component_type", "component_id").agg(F.sum("need").alias("need"))
    flavours = sold.join(lines.groupBy("flavour_id").agg(F.count("*").alias("lines")), "flavour_id")
    per_line = flavours.select("flavour_id", "transaction_year_quarter", (F.col("liters") / F.col("lines")).alias("part"))
    needed = per_line.join(needs, "flavour_id").groupBy("transaction_year_quarter", "component_type", "component_id")
    return needed.agg(F.sum(F.col("part") * F.col("need")).alias("liters_needed"))


def supply_links(fct_recipes: DataFrame, dim_ingredients: DataFrame, dim_providers: DataFrame) -> DataFrame:
    """Flavours and the providers of their ingredients, with the number of recipe lines that link them."""
    supplied = dim_ingredients.join(dim_providers.select("provider_id"), "provider_id", "left_semi")
    supplied = supplied.where("ingredient_id is not null").select("ingredient_id", "provider_id").distinct()
    lines = fct_recipes.where("flavour_id is not null").groupBy("ingredient_id", "flavour_id").agg(F.count("*").alias("n"))
    return lines.join(supplied, "ingredient_id").groupBy("flavour_id", "provider_id").agg(F.sum("n").alias("weight"))


def _finished_rounds(links: DataFrame, run_dir: str) -> list[tuple[int, float]]:
    try:
        rows = links.sparkSession.read.schema("round int, change double").parquet(f"{run_dir}/rounds").collect()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(tuple(r) for r in rows)


def provider_rank(links: DataFrame, dim_providers: DataFrame, run_dir: str) -> DataFrame:
    """Each provider's share of the visits of an endless random walk between flavours and providers.

    The walk follows links by their weight and starts anew at a random flavour with
    probability RESTART. Scores are passed along the links until no provider's score changes
    by more than SETTLED of itself; a round passes them STEPS times. Links and finished rounds are
    stored in ``run_dir``: a stopped run goes on from its last round. Use a new folder for new links.
    """
    spark = links.sparkSession
    rounds = _finished_rounds(links, run_dir)
    if not rounds:
        to_flavour = links.groupBy("provider_id").agg(F.sum("weight").alias("of_provider"))
        to_provider = links.groupBy("flavour_id").agg(F.sum("weight").alias("of_flavour"))
        both = links.join(to_flavour, "provider_id").join(to_provider, "flavour_id")
        both.write.mode("overwrite").parquet(f"{run_dir}/links")
    links = spark.read.parquet(f"{run_dir}/links")
    flavours = links.select("flavour_id").distinct().count()
    if not rounds:
        # A walk without restarts visits providers in proportion to their links.
        start = links.groupBy("provider_id").agg(F.sum("weight").cast("double").alias("weight"))
        total = start.agg(F.sum("weight")).first()[0] or 1.0
        start.select("provider_id", (F.col("weight") / total / 2).alias("score")).write.mode("overwrite").parquet(f"{run_dir}/scores-0000")
        rounds = [(0, 1.0)]
        _log(spark, run_dir, *rounds[0])
    while rounds[-1][1] > SETTLED:
        number = rounds[-1][0]
        before = spark.read.parquet(f"{run_dir}/scores-{number:04d}")
        scores, last = before, before
        for _ in range(STEPS):
            passed = F.sum(F.col("score") * F.col("weight") / F.col("of_provider"))
            at_flavours = links.join(scores, "provider_id").groupBy("flavour_id").agg((passed * (1 - RESTART) + RESTART / max(flavours, 1)).alias("visits"))
            passed = F.sum(F.col("visits") * F.col("weight") / F.col("of_flavour"))
            last, scores = scores, links.join(at_flavours, "flavour_id").groupBy("provider_id").agg((passed * (1 - RESTART)).alias("score"))
        compared = scores.join(last.select("provider_id", F.col("score").alias("earlier")), "provider_id")
        path = f"{run_dir}/scores-{number + 1:04d}"
        compared.write.mode("overwrite").parquet(path)
        change = spark.read.parquet(path).agg(F.max(F.abs(F.col("score") / F.col("earlier") - 1))).first()[0] or 0.0
        _log(spark, run_dir, number + 1, change)
        rounds.append((number + 1, change))
    scores = spark.read.parquet(f"{run_dir}/scores-{rounds[-1][0]:04d}")
    total = scores.agg(F.sum("score")).first()[0] or 1.0
    linked = links.groupBy("provider_id").agg(F.count("*").alias("linked_flavours"))
    found = dim_providers.select("provider_id", "provider_name").join(scores.join(linked, "provider_id"), "provider_id", "left")
    score = F.coalesce(F.col("score") / total, F.lit(0.0)).alias("score")
    return found.select("provider_id", "provider_name", score, F.coalesce("linked_flavours", F.lit(0)).cast("bigint").alias("linked_flavours"))


def _log(spark: SparkSession, run_dir: str, number: int, change: float) -> None:
    entry = spark.createDataFrame([(number, change)], "round int, change double")
    entry.coalesce(1).write.mode("append").parquet(f"{run_dir}/rounds")
