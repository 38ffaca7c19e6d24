"""Each report restated as one SQL query over the raw source tables.

The statements use DuckDB's dialect and read the seven sources as tables
named after them (``customers``, ``providers``, ...). They state what every
job returns without sharing any of its Spark code, which makes them an
independent check of the DataFrame plans: the tests run both and compare
the results. They are built from shared fragments, one per warehouse table,
so each statement is self-contained.

Amounts are summed as whole cents, like the Spark jobs, so both sides are
exact. Only reports with a fixed answer have a statement; approximate
profiles and free-form scans have none.
"""

from __future__ import annotations

from dimforge.functions.text import SPACE_SEPARATORS

# The trim set as a DuckDB expression.
_SPACES = " || ".join(f"chr({ord(c)})" for c in SPACE_SEPARATORS)


def _trim(col: str) -> str:
    return f"trim({col}, {_SPACES})"


def _date(col: str) -> str:
    """First whole-value match of M/d/yyyy, M/d/yy, d-MMM-yy (two-digit years 69-99 are 19yy)."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({col}, '%m/%d/%Y') AS DATE) "
        f"WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}') "
        f"THEN CAST(try_strptime({col}, '%m/%d/%y') AS DATE) "
        f"WHEN regexp_full_match({col}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({col}, '%d-%b-%y') AS DATE) END"
    )


def _round(expr: str, scale: int) -> str:
    f = 10**scale
    return f"(round(({expr}) * {f}.0) / {f}.0)"


def _cents(col: str) -> str:
    return f"CAST(round({col} * 100.0) AS BIGINT)"


def _dollars(sum_expr: str) -> str:
    return f"(CAST({sum_expr} AS DOUBLE) / 100.0)"


# ------------------------------------------------------------------ staging

STG_CUSTOMERS = f"""
SELECT CAST(customer_id AS BIGINT) AS customer_id, {_trim('name')} AS customer_name,
       {_trim('location_city')} AS customer_city, {_trim('location_country')} AS customer_country,
       {_date('generation_date')} AS generation_date, CAST(batch_number AS INTEGER) AS batch_number
FROM customers"""

STG_PROVIDERS = f"""
SELECT CAST(provider_id AS BIGINT) AS provider_id, {_trim('name')} AS provider_name,
       {_trim('location_city')} AS provider_city, {_trim('location_country')} AS provider_country,
       {_date('generation_date')} AS generation_date, CAST(batch_number AS INTEGER) AS batch_number
FROM providers"""

STG_RAW_MATERIALS = f"""
SELECT CAST(raw_material_id AS BIGINT) AS raw_material_id, {_trim('name')} AS raw_material_name,
       {_date('generation_date')} AS generation_date, CAST(batch_number AS INTEGER) AS batch_number
FROM raw_materials"""

STG_INGREDIENTS = f"""
SELECT CAST(ingredient_id AS BIGINT) AS ingredient_id, {_trim('name')} AS ingredient_name,
       {_trim('chemical_formula')} AS chemical_formula, CAST(weight_in_grams AS DOUBLE) AS weight_in_grams,
       CAST(cost_per_gram AS DOUBLE) AS cost_per_gram, CAST(provider_id AS BIGINT) AS provider_id,
       {_date('generation_date')} AS generation_date, CAST(batch_number AS INTEGER) AS batch_number
FROM ingredients"""

STG_FLAVOURS = f"""
SELECT CAST(flavour_id AS BIGINT) AS flavour_id, {_trim('name')} AS flavour_name,
       {_trim('description')} AS flavour_description,
       {_date('generation_date')} AS generation_date, CAST(batch_number AS INTEGER) AS batch_number
FROM flavours"""

STG_RECIPES = f"""
SELECT recipe_id, CAST(raw_material_id AS BIGINT) AS raw_material_id, raw_material_ratio,
       CAST(flavour_id AS BIGINT) AS flavour_id, flavour_ratio,
       CAST(ingredient_id AS BIGINT) AS ingredient_id, ingredient_ratio,
       nullif({_trim('heat_process')}, '') AS heat_process, "yield" AS yield_percentage,
       {_date('generation_date')} AS generation_date, CAST(batch_number AS INTEGER) AS batch_number
FROM recipes"""

STG_SALES_TRANSACTIONS = f"""
SELECT CAST(transaction_id AS BIGINT) AS transaction_id, CAST(customer_id AS BIGINT) AS customer_id,
       CAST(flavour_id AS BIGINT) AS flavour_id, CAST(quantity_liters AS BIGINT) AS quantity_liters,
       CAST(transaction_date AS DATE) AS transaction_date,
       upper({_trim('transaction_country')}) AS transaction_country,
       {_trim('transaction_town')} AS transaction_town, {_trim('postal_code')} AS postal_code,
       CAST(amount_dollar AS DOUBLE) AS amount_dollars,
       {_date('generation_date')} AS generation_date, CAST(batch_number AS INTEGER) AS batch_number
FROM sales_transactions"""

# ------------------------------------------------------------- intermediate

INT_CUSTOMERS = f"""
SELECT customer_id, customer_name, customer_city, customer_country FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY batch_number DESC NULLS LAST,
         generation_date DESC NULLS LAST, customer_name ASC NULLS LAST, customer_city ASC NULLS LAST,
         customer_country ASC NULLS LAST) AS rn
  FROM ({STG_CUSTOMERS})) WHERE rn = 1"""

INT_PROVIDERS = f"""
SELECT provider_id, provider_name, provider_city, provider_country FROM (
  SELECT *, row_number() OVER (PARTITION BY provider_id ORDER BY batch_number DESC NULLS LAST,
         generation_date DESC NULLS LAST, provider_name ASC NULLS LAST, provider_city ASC NULLS LAST,
         provider_country ASC NULLS LAST) AS rn
  FROM ({STG_PROVIDERS})) WHERE rn = 1"""

INT_FLAVOURS_SCD2 = f"""
WITH s AS ({STG_FLAVOURS}),
p AS (
  SELECT b1.flavour_id, b1.flavour_name, b1.flavour_description AS d1, b1.generation_date AS g1,
         b2.flavour_description AS d2, b2.generation_date AS g2,
         coalesce(b1.flavour_description <> b2.flavour_description, FALSE) AS ch
  FROM (SELECT * FROM s WHERE batch_number = 1) b1
  JOIN (SELECT * FROM s WHERE batch_number = 2) b2 ON b1.flavour_id = b2.flavour_id),
v AS (
  SELECT flavour_id, flavour_name, d1 AS flavour_description, g1 AS valid_from,
         CASE WHEN ch THEN g2 END AS valid_to, NOT ch AS is_current, 1 AS source_batch_number FROM p
  UNION ALL
  SELECT flavour_id, flavour_name, d2, g2, CAST(NULL AS DATE), TRUE, 2 FROM p WHERE ch)
SELECT md5(CAST(flavour_id AS VARCHAR) || '|' || CAST(valid_from AS VARCHAR) || '|'
           || CAST(source_batch_number AS VARCHAR)) AS flavour_scd_key,
       flavour_id, flavour_name, flavour_description, valid_from, valid_to, is_current,
       CAST(source_batch_number AS INTEGER) AS source_batch_number
FROM v"""

INT_RECIPES = f"""
SELECT md5(recipe_id || '|' || CAST(batch_number AS VARCHAR)) AS recipe_key, recipe_id, raw_material_id,
       raw_material_ratio, flavour_id, flavour_ratio, ingredient_id, ingredient_ratio,
       raw_material_ratio + flavour_ratio + ingredient_ratio AS total_ratio, heat_process,
       yield_percentage, generation_date, batch_number
FROM ({STG_RECIPES})"""

# -------------------------------------------------------------------- marts

DIM_CUSTOMERS = INT_CUSTOMERS
DIM_PROVIDERS = INT_PROVIDERS
DIM_RAW_MATERIALS = f"SELECT raw_material_id, raw_material_name FROM ({STG_RAW_MATERIALS})"
DIM_INGREDIENTS = f"""
SELECT ingredient_id, ingredient_name, chemical_formula, weight_in_grams, cost_per_gram,
       {_round('weight_in_grams * cost_per_gram', 2)} AS total_ingredient_value, provider_id
FROM ({STG_INGREDIENTS})"""
DIM_FLAVOURS = f"""
SELECT flavour_scd_key, flavour_id, flavour_name, flavour_description, valid_from, valid_to, is_current
FROM ({INT_FLAVOURS_SCD2})"""
DIM_RECIPES = f"SELECT recipe_key, recipe_id, heat_process, yield_percentage, batch_number FROM ({INT_RECIPES})"
DIM_DATE = """
SELECT CAST(d AS DATE) AS date_key, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(dayofweek(d) AS INTEGER) AS day_of_week, monthname(d) AS month_name, dayname(d) AS day_name,
       CAST(year(d) AS VARCHAR) || '-Q' || CAST(quarter(d) AS VARCHAR) AS year_quarter
FROM (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS d)"""
FCT_SALES_TRANSACTIONS = f"""
SELECT transaction_id, customer_id, flavour_id, quantity_liters, transaction_date, transaction_country,
       transaction_town, postal_code, amount_dollars,
       CAST(year(transaction_date) AS INTEGER) AS transaction_year,
       CAST(quarter(transaction_date) AS INTEGER) AS transaction_quarter,
       CAST(year(transaction_date) AS VARCHAR) || '-Q' || CAST(quarter(transaction_date) AS VARCHAR)
         AS transaction_year_quarter
FROM ({STG_SALES_TRANSACTIONS})"""
FCT_PROVIDER_INVENTORY = f"""
SELECT i.ingredient_id, i.ingredient_name, i.chemical_formula, i.weight_in_grams, i.cost_per_gram,
       {_round('i.weight_in_grams * i.cost_per_gram', 2)} AS total_ingredient_value,
       p.provider_id, p.provider_name, p.provider_city, p.provider_country
FROM ({STG_INGREDIENTS}) i LEFT JOIN ({INT_PROVIDERS}) p ON i.provider_id = p.provider_id"""


def _share(col: str) -> str:
    return (
        f"CASE WHEN total_ratio IS NULL OR total_ratio = 0 THEN NULL "
        f"ELSE {_round(f'{col} / total_ratio', 4)} END"
    )


FCT_RECIPE_COMPOSITION = f"""
SELECT recipe_key, recipe_id, raw_material_id, raw_material_ratio, flavour_id, flavour_ratio,
       ingredient_id, ingredient_ratio, total_ratio,
       {_share('raw_material_ratio')} AS raw_material_pct, {_share('flavour_ratio')} AS flavour_pct,
       {_share('ingredient_ratio')} AS ingredient_pct, heat_process, yield_percentage, batch_number
FROM ({INT_RECIPES})"""

# ---------------------------------------------------------- analyst reports

TOP_CUSTOMERS = f"""
SELECT c.customer_name, {_dollars(f"sum({_cents('s.amount_dollars')})")} AS total_sales
FROM ({FCT_SALES_TRANSACTIONS}) s JOIN ({DIM_CUSTOMERS}) c ON s.customer_id = c.customer_id
GROUP BY c.customer_name
ORDER BY sum({_cents('s.amount_dollars')}) DESC NULLS LAST, c.customer_name ASC NULLS LAST
LIMIT 5"""

INVENTORY_BY_COUNTRY = f"""
SELECT provider_country, {_dollars(f"sum({_cents('total_ingredient_value')})")} AS total_value
FROM ({FCT_PROVIDER_INVENTORY}) GROUP BY provider_country
ORDER BY total_value DESC NULLS LAST, provider_country ASC NULLS LAST"""

FLAVOUR_HISTORY = f"""
SELECT flavour_name, flavour_description, valid_from, valid_to, is_current
FROM ({DIM_FLAVOURS}) WHERE flavour_id = 7
ORDER BY valid_from ASC NULLS LAST, valid_to ASC NULLS LAST, flavour_description ASC NULLS LAST,
         flavour_name ASC NULLS LAST, is_current ASC NULLS LAST"""

SALES_BY_QUARTER = f"""
SELECT transaction_country, transaction_year_quarter, count(*) AS lines,
       CAST(sum(quantity_liters) AS BIGINT) AS liters,
       {_dollars(f"sum({_cents('amount_dollars')})")} AS amount
FROM ({FCT_SALES_TRANSACTIONS}) GROUP BY transaction_country, transaction_year_quarter"""

_CURRENT_MIN = """(SELECT flavour_id, min({col}) AS {col} FROM ({dim}) WHERE is_current GROUP BY flavour_id)"""

TOP_FLAVOURS = f"""
WITH t AS (
  SELECT flavour_id, CAST(sum(quantity_liters) AS BIGINT) AS liters
  FROM ({FCT_SALES_TRANSACTIONS}) WHERE flavour_id IS NOT NULL GROUP BY flavour_id
  ORDER BY liters DESC NULLS LAST, flavour_id ASC LIMIT 10)
SELECT t.flavour_id, n.flavour_name, t.liters
FROM t LEFT JOIN {_CURRENT_MIN.format(col='flavour_name', dim=DIM_FLAVOURS)} n ON t.flavour_id = n.flavour_id"""

RECIPE_FLAVOUR_USAGE = f"""
WITH u AS (
  SELECT flavour_id, count(*) AS recipe_rows, count(DISTINCT recipe_id) AS distinct_recipes,
         (CAST(sum(CAST(round(flavour_pct * 10000.0) AS BIGINT)) AS DOUBLE)
           / CAST(count(flavour_pct) AS DOUBLE)) / 10000.0 AS avg_flavour_pct
  FROM ({FCT_RECIPE_COMPOSITION}) GROUP BY flavour_id)
SELECT u.flavour_id, d.flavour_description, u.recipe_rows, u.distinct_recipes, u.avg_flavour_pct
FROM u LEFT JOIN {_CURRENT_MIN.format(col='flavour_description', dim=DIM_FLAVOURS)} d
  ON u.flavour_id = d.flavour_id"""

SALES_FLAVOUR_AS_OF = f"""
SELECT s.transaction_id, s.flavour_id, s.transaction_date, f.flavour_scd_key, f.flavour_description
FROM ({FCT_SALES_TRANSACTIONS}) s LEFT JOIN ({DIM_FLAVOURS}) f
  ON s.flavour_id = f.flavour_id AND f.valid_from <= s.transaction_date
 AND (f.valid_to IS NULL OR s.transaction_date < f.valid_to)"""

RECIPE_RATIO_VIOLATIONS = f"""
SELECT recipe_key, recipe_id, batch_number, raw_material_ratio, flavour_ratio, ingredient_ratio, total_ratio
FROM ({FCT_RECIPE_COMPOSITION}) WHERE total_ratio < 0.99 OR total_ratio > 1.01"""

RECIPE_ORPHAN_INGREDIENTS = f"""
SELECT r.ingredient_id, count(*) AS recipe_rows, count(DISTINCT r.recipe_id) AS distinct_recipes
FROM ({FCT_RECIPE_COMPOSITION}) r
WHERE r.ingredient_id IS NULL
   OR r.ingredient_id NOT IN (SELECT ingredient_id FROM ({DIM_INGREDIENTS}) WHERE ingredient_id IS NOT NULL)
GROUP BY r.ingredient_id"""

INGREDIENTS_WITHOUT_PROVIDER = f"""
SELECT ingredient_id, ingredient_name, provider_id FROM ({DIM_INGREDIENTS})
WHERE provider_id IS NULL
   OR provider_id NOT IN (SELECT provider_id FROM ({DIM_PROVIDERS}) WHERE provider_id IS NOT NULL)"""

SALES_OUTSIDE_CALENDAR = f"""
SELECT transaction_id, transaction_date, batch_number, amount_dollars FROM ({STG_SALES_TRANSACTIONS})
WHERE transaction_date IS NULL OR transaction_date < DATE '2023-01-01' OR transaction_date > DATE '2025-12-31'"""

CURRENT_FLAVOURS = f"""
SELECT flavour_scd_key, flavour_id, flavour_name, flavour_description, valid_from
FROM ({DIM_FLAVOURS}) WHERE is_current"""

SCD2_CHANGE_STATS = f"""
SELECT count(DISTINCT flavour_id) FILTER (WHERE NOT is_current) AS changed,
       count(DISTINCT flavour_id) AS total
FROM ({INT_FLAVOURS_SCD2})"""

PROVIDER_BATCH_DIFF = f"""
WITH s AS ({STG_PROVIDERS})
SELECT b1.provider_id, b1.provider_country AS country_1, b2.provider_country AS country_2,
       b1.provider_city AS city_1, b2.provider_city AS city_2,
       coalesce(b1.provider_name <> b2.provider_name, FALSE) AS name_changed,
       coalesce(b1.provider_city <> b2.provider_city, FALSE) AS city_changed,
       coalesce(b1.provider_country <> b2.provider_country, FALSE) AS country_changed,
       coalesce(b1.provider_name <> b2.provider_name, FALSE)
         OR coalesce(b1.provider_city <> b2.provider_city, FALSE)
         OR coalesce(b1.provider_country <> b2.provider_country, FALSE) AS any_changed
FROM (SELECT * FROM s WHERE batch_number = 1) b1
JOIN (SELECT * FROM s WHERE batch_number = 2) b2 ON b1.provider_id = b2.provider_id"""

# ------------------------------------------------------------------ history

FLAVOUR_SCD2_ALL_BATCHES = f"""
WITH k AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY flavour_id, batch_number
             ORDER BY generation_date DESC NULLS LAST, flavour_description ASC NULLS LAST,
                      flavour_name ASC NULLS LAST) AS rn
    FROM ({STG_FLAVOURS})) WHERE rn = 1),
m AS (
  SELECT *, lag(batch_number) OVER w IS NULL
            OR flavour_description IS DISTINCT FROM lag(flavour_description) OVER w AS opens
  FROM k WINDOW w AS (PARTITION BY flavour_id ORDER BY batch_number)),
v AS (
  SELECT flavour_id, flavour_name, flavour_description, generation_date AS valid_from,
         lead(generation_date) OVER w AS valid_to, lead(batch_number) OVER w IS NULL AS is_current,
         batch_number AS source_batch_number
  FROM m WHERE opens WINDOW w AS (PARTITION BY flavour_id ORDER BY batch_number))
SELECT md5(CAST(flavour_id AS VARCHAR) || '|' || CAST(valid_from AS VARCHAR) || '|'
           || CAST(source_batch_number AS VARCHAR)) AS flavour_scd_key,
       flavour_id, flavour_name, flavour_description, valid_from, valid_to, is_current, source_batch_number
FROM v"""

CUSTOMER_SCD2_HISTORY = f"""
WITH k AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, batch_number
             ORDER BY generation_date DESC NULLS LAST, customer_name ASC NULLS LAST,
                      customer_city ASC NULLS LAST, customer_country ASC NULLS LAST) AS rn
    FROM ({STG_CUSTOMERS})) WHERE rn = 1),
m AS (
  SELECT *, lag(batch_number) OVER w IS NULL
            OR customer_city IS DISTINCT FROM lag(customer_city) OVER w
            OR customer_country IS DISTINCT FROM lag(customer_country) OVER w AS opens
  FROM k WINDOW w AS (PARTITION BY customer_id ORDER BY batch_number))
SELECT customer_id, customer_name, customer_city, customer_country, generation_date AS valid_from,
       lead(generation_date) OVER w AS valid_to, lead(batch_number) OVER w IS NULL AS is_current,
       batch_number AS source_batch_number
FROM m WHERE opens WINDOW w AS (PARTITION BY customer_id ORDER BY batch_number)"""

# ------------------------------------------------------------------- audits

DQ_DUPLICATE_TRANSACTIONS = """
SELECT transaction_id, count(*) AS copies, count(DISTINCT batch_number) AS batches,
       count(DISTINCT amount_dollar) AS distinct_amounts, count(DISTINCT amount_dollar) > 1 AS conflicting
FROM sales_transactions GROUP BY transaction_id HAVING count(*) > 1"""

_SOURCES = ("customers", "providers", "raw_materials", "ingredients", "flavours", "recipes", "sales_transactions")

DQ_EXACT_DUPLICATES = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows,
       (SELECT count(*) FROM {t}) = (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS passed"""
    for t in _SOURCES
)

LATE_SALES_BY_BATCH = f"""
WITH s AS ({STG_SALES_TRANSACTIONS}),
b AS (SELECT batch_number, count(*) AS rows, max(transaction_date) AS max_date FROM s GROUP BY batch_number),
c AS (SELECT b.*, (SELECT max(s2.transaction_date) FROM s s2 WHERE s2.batch_number < b.batch_number)
        AS covered_until FROM b)
SELECT c.batch_number, c.rows, c.max_date, c.covered_until,
       (SELECT count(*) FROM s WHERE s.batch_number = c.batch_number
          AND s.transaction_date <= c.covered_until) AS late_rows
FROM c"""

GENERATION_DATE_AUDIT = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, generation_date AS raw_text, {_date('generation_date')} AS parsed_date,
       count(*) AS row_count FROM {t} GROUP BY generation_date"""
    for t in _SOURCES
)

_LAYERED = {
    "raw": {t: f"SELECT * FROM {t}" for t in _SOURCES},
    "staging": {
        "stg_customers": STG_CUSTOMERS,
        "stg_providers": STG_PROVIDERS,
        "stg_raw_materials": STG_RAW_MATERIALS,
        "stg_ingredients": STG_INGREDIENTS,
        "stg_flavours": STG_FLAVOURS,
        "stg_recipes": STG_RECIPES,
        "stg_sales_transactions": STG_SALES_TRANSACTIONS,
    },
    "intermediate": {
        "int_customers": INT_CUSTOMERS,
        "int_providers": INT_PROVIDERS,
        "int_flavours_scd2": INT_FLAVOURS_SCD2,
        "int_recipes": INT_RECIPES,
    },
    "marts": {
        "dim_customers": DIM_CUSTOMERS,
        "dim_providers": DIM_PROVIDERS,
        "dim_raw_materials": DIM_RAW_MATERIALS,
        "dim_ingredients": DIM_INGREDIENTS,
        "dim_flavours": DIM_FLAVOURS,
        "dim_recipes": DIM_RECIPES,
        "dim_date": DIM_DATE,
        "fct_sales_transactions": FCT_SALES_TRANSACTIONS,
        "fct_provider_inventory": FCT_PROVIDER_INVENTORY,
        "fct_recipe_composition": FCT_RECIPE_COMPOSITION,
    },
}


def _counts(layer: str, with_layer: bool) -> list[str]:
    lead = f"'{layer}' AS layer, " if with_layer else ""
    return [
        f"SELECT {lead}'{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS row_count"
        for name, sql in _LAYERED[layer].items()
    ]


ROW_COUNT_AUDIT = "\nUNION ALL\n".join(q for layer in _LAYERED for q in _counts(layer, True))
WAREHOUSE_BUILD = ROW_COUNT_AUDIT
RAW_INGEST = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, TRUE AS loaded, (SELECT count(*) FROM {t}) AS row_count" for t in _SOURCES
)
STAGING_BUILD = "\nUNION ALL\n".join(_counts("staging", False))
INTERMEDIATE_BUILD = "\nUNION ALL\n".join(_counts("intermediate", False))
MARTS_BUILD = "\nUNION ALL\n".join(_counts("marts", False))

# ------------------------------------------------------ incremental & streams

CUSTOMER_INCREMENTAL_UPSERT = DIM_CUSTOMERS
TABLE_OVERWRITE = DIM_CUSTOMERS
SALES_STREAM_FACT = FCT_SALES_TRANSACTIONS
SALES_STREAM_QUARTERLY_TOTALS = SALES_BY_QUARTER

SALES_FACT_INCREMENTAL_MERGE = f"""
SELECT transaction_id, customer_id, flavour_id, quantity_liters, transaction_date, transaction_country,
       transaction_town, postal_code, amount_dollars, transaction_year, transaction_quarter,
       transaction_year_quarter
FROM (
  SELECT f.*, row_number() OVER (PARTITION BY transaction_id ORDER BY batch_number DESC NULLS LAST,
           generation_date DESC NULLS LAST, amount_dollars DESC NULLS LAST, customer_id ASC NULLS LAST,
           flavour_id ASC NULLS LAST, quantity_liters ASC NULLS LAST, transaction_date ASC NULLS LAST,
           transaction_country ASC NULLS LAST, transaction_town ASC NULLS LAST, postal_code ASC NULLS LAST,
           transaction_year ASC NULLS LAST, transaction_quarter ASC NULLS LAST,
           transaction_year_quarter ASC NULLS LAST) AS rn
  FROM (
    SELECT s.*, CAST(year(transaction_date) AS INTEGER) AS transaction_year,
           CAST(quarter(transaction_date) AS INTEGER) AS transaction_quarter,
           CAST(year(transaction_date) AS VARCHAR) || '-Q' || CAST(quarter(transaction_date) AS VARCHAR)
             AS transaction_year_quarter
    FROM ({STG_SALES_TRANSACTIONS}) s) f)
WHERE rn = 1"""

# ------------------------------------------------------------ quality rules

_MART_KEYS = (
    ("dim_customers", "customer_id"),
    ("dim_providers", "provider_id"),
    ("dim_raw_materials", "raw_material_id"),
    ("dim_ingredients", "ingredient_id"),
    ("dim_flavours", "flavour_scd_key"),
    ("dim_date", "date_key"),
    ("dim_recipes", "recipe_key"),
    ("fct_sales_transactions", "transaction_id"),
    ("fct_provider_inventory", "ingredient_id"),
    ("fct_recipe_composition", "recipe_key"),
)
_MART = _LAYERED["marts"]

DQ_PRIMARY_KEY = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_column, count(*) AS row_count,
       count(*) FILTER (WHERE {k} IS NULL) AS null_keys, count(*) - count(DISTINCT {k}) AS duplicate_keys,
       count(*) > 0 AND count(*) FILTER (WHERE {k} IS NULL) = 0 AND count(*) = count(DISTINCT {k}) AS passed
FROM ({_MART[t]})"""
    for t, k in _MART_KEYS
)


def _orphans(
    name: str, table: str, child: str, fk: str, parent: str, pk: str, passed: str = "{obs} = 0"
) -> str:
    """Child rows with a NULL key or no parent; ``passed`` is a condition on ``{obs}``."""
    observed = (
        f"(SELECT count(*) FROM ({child}) c WHERE c.{fk} IS NULL OR NOT EXISTS "
        f"(SELECT 1 FROM ({parent}) p WHERE p.{pk} = c.{fk}))"
    )
    return (
        f"SELECT '{name}' AS check_name, '{table}' AS table_name, {observed} AS observed, "
        f"{passed.format(obs=observed)} AS passed"
    )


_CURRENT = f"SELECT * FROM ({DIM_FLAVOURS}) WHERE is_current"
_SALES, _RECIPES = FCT_SALES_TRANSACTIONS, FCT_RECIPE_COMPOSITION

_FK = [
    _orphans("sales_customer", "fct_sales_transactions", _SALES, "customer_id", DIM_CUSTOMERS, "customer_id"),
    _orphans("sales_date", "fct_sales_transactions", _SALES, "transaction_date", DIM_DATE, "date_key"),
    _orphans(
        "recipe_raw_material", "fct_recipe_composition", _RECIPES, "raw_material_id", DIM_RAW_MATERIALS,
        "raw_material_id",
    ),
]
_FK_CURRENT = [
    _orphans("sales_current_flavour", "fct_sales_transactions", _SALES, "flavour_id", _CURRENT, "flavour_id"),
    _orphans("recipe_current_flavour", "fct_recipe_composition", _RECIPES, "flavour_id", _CURRENT, "flavour_id"),
]
DQ_FOREIGN_KEY = "\nUNION ALL\n".join(_FK)
DQ_FOREIGN_KEY_CURRENT = "\nUNION ALL\n".join(_FK_CURRENT)

# Expected figures reconciled with the sources (the jobs' defaults).
_EXPECT_INGREDIENT_ORPHANS = (
    "(SELECT count(*) FROM ingredients i WHERE i.provider_id IS NULL OR NOT EXISTS "
    "(SELECT 1 FROM providers p WHERE p.provider_id = i.provider_id))"
)
_EXPECT_RECIPE_ORPHANS_HI = "((SELECT count(*) FROM recipes) * 0.36)"
_ORPHANS = [
    _orphans(
        "ingredient_without_provider", "dim_ingredients", DIM_INGREDIENTS, "provider_id", DIM_PROVIDERS,
        "provider_id", f"{{obs}} BETWEEN {_EXPECT_INGREDIENT_ORPHANS} AND {_EXPECT_INGREDIENT_ORPHANS}",
    ),
    _orphans(
        "recipe_without_ingredient", "fct_recipe_composition", _RECIPES, "ingredient_id", DIM_INGREDIENTS,
        "ingredient_id", f"{{obs}} > 0 AND {{obs}} < {_EXPECT_RECIPE_ORPHANS_HI}",
    ),
]
DQ_KNOWN_ORPHANS = "\nUNION ALL\n".join(_ORPHANS)

DQ_SCD2_ONE_CURRENT = f"""
WITH o AS (SELECT flavour_id FROM ({_CURRENT}) GROUP BY flavour_id HAVING count(*) > 1)
SELECT 'one_current' AS check_name, 'dim_flavours' AS table_name, (SELECT count(*) FROM o) AS observed,
       (SELECT count(*) FROM o) = 0 AS passed,
       coalesce((SELECT list(flavour_id ORDER BY flavour_id) FROM (SELECT flavour_id FROM o ORDER BY flavour_id
                 LIMIT 5)), []) AS first_offenders"""


def _count_rule(name: str, table: str, source: str, predicate: str, passed: str = "= 0") -> str:
    observed = f"(SELECT count(*) FROM ({source}) WHERE {predicate})"
    return f"SELECT '{name}' AS check_name, '{table}' AS table_name, {observed} AS observed, {observed} {passed} AS passed"


_VALIDITY = [
    _count_rule("closed_has_valid_to", "dim_flavours", DIM_FLAVOURS, "is_current = FALSE AND valid_to IS NULL"),
    _count_rule("current_open", "dim_flavours", DIM_FLAVOURS, "is_current = TRUE AND valid_to IS NOT NULL"),
]
DQ_SCD2_VALIDITY = "\nUNION ALL\n".join(_VALIDITY)

_CONTINUITY_SOURCE = f"""
SELECT is_current, valid_to, lead(valid_from) OVER (PARTITION BY flavour_id ORDER BY valid_from ASC NULLS LAST,
       is_current ASC NULLS LAST, flavour_description ASC NULLS LAST) AS next_from
FROM ({DIM_FLAVOURS})"""
DQ_SCD2_CONTINUITY = _count_rule(
    "continuity", "dim_flavours", _CONTINUITY_SOURCE, "is_current = FALSE AND valid_to <> next_from"
)

DQ_RATIO_SUM = _count_rule(
    "ratio_sum", "fct_recipe_composition", _RECIPES, "total_ratio < 0.99 OR total_ratio > 1.01"
)

_RANGES = [
    _count_rule(
        "ratios_0_1", "fct_recipe_composition", _RECIPES,
        "raw_material_ratio < 0 OR raw_material_ratio > 1 OR flavour_ratio < 0 OR flavour_ratio > 1 "
        "OR ingredient_ratio < 0 OR ingredient_ratio > 1",
    ),
    _count_rule("yield_0_100", "fct_recipe_composition", _RECIPES, "yield_percentage < 0 OR yield_percentage > 100"),
    _count_rule("amount_not_negative", "fct_sales_transactions", _SALES, "amount_dollars < 0"),
    _count_rule("quantity_not_negative", "fct_sales_transactions", _SALES, "quantity_liters < 0"),
    _count_rule(
        "sales_date_in_calendar", "fct_sales_transactions", _SALES,
        "transaction_date < DATE '2023-01-01' OR transaction_date > DATE '2025-12-31'",
    ),
    _count_rule(
        "inventory_value_positive", "fct_provider_inventory", FCT_PROVIDER_INVENTORY, "total_ingredient_value <= 0"
    ),
    _count_rule("weight_positive", "dim_ingredients", DIM_INGREDIENTS, "weight_in_grams <= 0"),
]
DQ_RANGE = "\nUNION ALL\n".join(_RANGES)

_ANOMALIES = [
    _count_rule(
        "zero_amount", "fct_sales_transactions", _SALES, "amount_dollars = 0",
        "= (SELECT count(*) FROM sales_transactions WHERE amount_dollar = 0)",
    ),
    _count_rule(
        "zero_quantity", "fct_sales_transactions", _SALES, "quantity_liters = 0",
        "= (SELECT count(*) FROM sales_transactions WHERE quantity_liters = 0)",
    ),
]
DQ_KNOWN_ANOMALY = "\nUNION ALL\n".join(_ANOMALIES)

_EXPECTED_ROWS = {
    "dim_customers": "(SELECT count(DISTINCT customer_id) FROM customers)",
    "dim_providers": "(SELECT count(DISTINCT provider_id) FROM providers)",
    "dim_raw_materials": "(SELECT count(*) FROM raw_materials)",
    "dim_ingredients": "(SELECT count(*) FROM ingredients)",
    "fct_sales_transactions": "(SELECT count(*) FROM sales_transactions)",
    "fct_provider_inventory": "(SELECT count(*) FROM ingredients)",
}
_ROW_COUNTS = [
    f"SELECT 'row_count_{t}' AS check_name, '{t}' AS table_name, (SELECT count(*) FROM ({_MART[t]})) AS observed, "
    f"(SELECT count(*) FROM ({_MART[t]})) = {expected} AS passed"
    for t, expected in _EXPECTED_ROWS.items()
]
DQ_ROW_COUNT = "\nUNION ALL\n".join(_ROW_COUNTS)

_EXPECTED_FLAVOURS = (
    "(SELECT count(DISTINCT flavour_id) FROM flavours WHERE batch_number = 1 AND flavour_id IN "
    "(SELECT flavour_id FROM flavours WHERE batch_number = 2))"
)
DQ_DISTINCT_COUNT = (
    f"SELECT 'distinct_flavours' AS check_name, 'dim_flavours' AS table_name, "
    f"(SELECT count(DISTINCT flavour_id) FROM ({DIM_FLAVOURS})) AS observed, "
    f"(SELECT count(DISTINCT flavour_id) FROM ({DIM_FLAVOURS})) = {_EXPECTED_FLAVOURS} AS passed"
)

_SUITE_PARTS = [
    f"SELECT 'primary_key_' || table_name AS check_name, table_name, duplicate_keys AS observed, passed "
    f"FROM ({DQ_PRIMARY_KEY})",
    DQ_FOREIGN_KEY,
    DQ_FOREIGN_KEY_CURRENT,
    DQ_KNOWN_ORPHANS,
    f"SELECT check_name, table_name, observed, passed FROM ({DQ_SCD2_ONE_CURRENT})",
    DQ_SCD2_VALIDITY,
    DQ_SCD2_CONTINUITY,
    DQ_RATIO_SUM,
    DQ_RANGE,
    DQ_KNOWN_ANOMALY,
    DQ_ROW_COUNT,
    DQ_DISTINCT_COUNT,
]
DQ_SUITE = (
    "WITH r AS (\n"
    + "\nUNION ALL\n".join(f"SELECT * FROM ({p})" for p in _SUITE_PARTS)
    + "\n) SELECT check_name, table_name, observed, passed, bool_and(passed) OVER () AS gate_passed FROM r"
)

# ----------------------------------------------------- planning and publishing

_SALES_ROWS = f"""
SELECT s.*, CAST(year(transaction_date) AS VARCHAR) || '-Q' || CAST(quarter(transaction_date) AS VARCHAR)
         AS transaction_year_quarter
FROM ({STG_SALES_TRANSACTIONS}) s"""
_SALES_ORDER = """batch_number DESC NULLS LAST, generation_date DESC NULLS LAST, amount_dollars DESC NULLS LAST,
  customer_id ASC NULLS LAST, flavour_id ASC NULLS LAST, quantity_liters ASC NULLS LAST,
  transaction_date ASC NULLS LAST, transaction_country ASC NULLS LAST, transaction_town ASC NULLS LAST,
  postal_code ASC NULLS LAST"""

# The state after each batch is ranked anew from all rows up to it.
SALES_RESTATEMENT_BY_BATCH = f"""
WITH f AS ({_SALES_ROWS}),
b AS (SELECT batch_number AS b, lag(batch_number) OVER (ORDER BY batch_number) AS earlier
      FROM (SELECT DISTINCT batch_number FROM f WHERE batch_number IS NOT NULL)),
known AS (SELECT b, earlier, transaction_id, transaction_year_quarter AS q, amount_dollars
          FROM b JOIN f ON f.batch_number <= b.b
          QUALIFY row_number() OVER (PARTITION BY b, transaction_id ORDER BY {_SALES_ORDER}) = 1),
totals AS (SELECT b, earlier, q, count(*) AS lines, coalesce(sum({_cents('amount_dollars')}), 0) AS cents
           FROM known GROUP BY ALL),
compared AS (SELECT n.b, n.q, count(*) FILTER (WHERE o.b IS NULL) AS new_lines,
                    count(*) FILTER (WHERE o.b IS NOT NULL AND n.amount_dollars IS DISTINCT FROM o.amount_dollars)
                      AS corrected_lines
             FROM known n LEFT JOIN known o ON o.b = n.earlier AND o.transaction_id IS NOT DISTINCT FROM n.transaction_id
             GROUP BY ALL)
SELECT t.b AS batch_number, t.q AS transaction_year_quarter, t.lines, {_dollars('t.cents')} AS amount,
       {_dollars('(t.cents - coalesce(o.cents, 0))')} AS amount_change, c.new_lines, c.corrected_lines
FROM totals t JOIN compared c ON c.b = t.b AND c.q IS NOT DISTINCT FROM t.q
LEFT JOIN totals o ON o.b = t.earlier AND o.q IS NOT DISTINCT FROM t.q"""

FLAVOUR_ABC_CLASSES = f"""
WITH a AS (SELECT flavour_id, coalesce(sum(cents), 0) AS cents
           FROM (SELECT flavour_id, {_cents('amount_dollars')} AS cents FROM ({FCT_SALES_TRANSACTIONS})
                 UNION ALL SELECT flavour_id, 0 FROM ({STG_FLAVOURS}))
           WHERE flavour_id IS NOT NULL GROUP BY flavour_id),
r AS (SELECT *, row_number() OVER o AS sales_rank, sum(cents) OVER (o ROWS UNBOUNDED PRECEDING) AS upto,
             sum(cents) OVER () AS total
      FROM a WINDOW o AS (ORDER BY cents DESC, flavour_id))
SELECT flavour_id, {_dollars('cents')} AS amount, sales_rank,
       CASE WHEN total > 0 THEN CAST(upto AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
       CASE WHEN total <= 0 THEN 'C' WHEN (upto - cents) * 100 < total * 80 THEN 'A'
            WHEN (upto - cents) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM r"""

PROVIDER_SUPPLY_RISK = f"""
WITH lines AS (SELECT row_number() OVER () AS line, flavour_id, ingredient_id FROM ({FCT_RECIPE_COMPOSITION})),
supplied AS (SELECT DISTINCT i.ingredient_id, p.provider_id
             FROM ({DIM_INGREDIENTS}) i JOIN ({DIM_PROVIDERS}) p ON p.provider_id = i.provider_id),
used AS (SELECT s.provider_id, l.flavour_id, count(*) AS n
         FROM lines l LEFT JOIN supplied s ON s.ingredient_id = l.ingredient_id GROUP BY ALL),
sold AS (SELECT l.flavour_id, l.n, s.liters, s.cents
         FROM (SELECT flavour_id, count(*) AS n FROM lines GROUP BY ALL) l
         JOIN (SELECT flavour_id, sum(quantity_liters) AS liters, sum({_cents('amount_dollars')}) AS cents
               FROM ({FCT_SALES_TRANSACTIONS}) GROUP BY ALL) s ON s.flavour_id = l.flavour_id)
SELECT p.provider_id, p.provider_name, CAST(coalesce(sum(u.n), 0) AS BIGINT) AS recipe_lines,
       count(u.flavour_id) AS flavours,
       coalesce(sum(CAST(u.n AS DOUBLE) / s.n * s.liters), 0.0) AS liters_at_risk,
       coalesce(sum(CAST(u.n AS DOUBLE) / s.n * s.cents), 0.0) / 100.0 AS amount_at_risk
FROM (SELECT provider_id, provider_name FROM ({DIM_PROVIDERS}) UNION ALL SELECT NULL, NULL) p
LEFT JOIN used u ON u.provider_id IS NOT DISTINCT FROM p.provider_id
LEFT JOIN sold s ON s.flavour_id = u.flavour_id
GROUP BY p.provider_id, p.provider_name"""


def _lacks(column: str, parent: str, key: str) -> str:
    return f"({column} IS NULL OR {column} NOT IN (SELECT {key} FROM ({parent}) WHERE {key} IS NOT NULL))"


def _reasons(rules: dict[str, str]) -> str:
    named = ", ".join(f"CASE WHEN {rule} THEN '{name}' END" for name, rule in sorted(rules.items()))
    return f"list_filter([{named}], lambda x: x IS NOT NULL)"


_SALES_REASONS = {
    "primary_key": f"row_number() OVER (PARTITION BY transaction_id ORDER BY {_SALES_ORDER}) > 1",
    "sales_customer": _lacks("customer_id", DIM_CUSTOMERS, "customer_id"),
    "sales_date": _lacks("transaction_date", DIM_DATE, "date_key"),
    "sales_current_flavour": _lacks("flavour_id", _CURRENT, "flavour_id"),
    "amount_not_negative": "amount_dollars < 0",
    "quantity_not_negative": "quantity_liters < 0",
}
_RECIPE_ORDER = ", ".join(
    f"{c} ASC NULLS LAST"
    for c in (
        "recipe_id", "raw_material_id", "raw_material_ratio", "flavour_id", "flavour_ratio", "ingredient_id",
        "ingredient_ratio", "total_ratio", "heat_process", "yield_percentage", "batch_number",
    )
)
_RECIPE_REASONS = {
    "primary_key": f"row_number() OVER (PARTITION BY recipe_key ORDER BY generation_date DESC NULLS LAST, {_RECIPE_ORDER}) > 1",
    "recipe_raw_material": _lacks("raw_material_id", DIM_RAW_MATERIALS, "raw_material_id"),
    "recipe_current_flavour": _lacks("flavour_id", _CURRENT, "flavour_id"),
    "ratio_sum": "total_ratio < 0.99 OR total_ratio > 1.01",
    "ratios_0_1": " OR ".join(f"{c}_ratio < 0 OR {c}_ratio > 1" for c in ("raw_material", "flavour", "ingredient")),
    "yield_0_100": "yield_percentage < 0 OR yield_percentage > 100",
}
FACTS_QUARANTINE_LOAD = f"""
SELECT * FROM (
  SELECT 'fct_sales_transactions' AS table_name, CAST(transaction_id AS VARCHAR) AS row_key, batch_number,
         {_reasons(_SALES_REASONS)} AS reasons FROM ({STG_SALES_TRANSACTIONS})
  UNION ALL
  SELECT 'fct_recipe_composition', recipe_key, batch_number, {_reasons(_RECIPE_REASONS)} FROM ({INT_RECIPES}))
WHERE len(reasons) > 0"""

# Statement per job name.
STATEMENTS: dict[str, str] = {
    "stg_customers": STG_CUSTOMERS,
    "stg_providers": STG_PROVIDERS,
    "stg_raw_materials": STG_RAW_MATERIALS,
    "stg_ingredients": STG_INGREDIENTS,
    "stg_flavours": STG_FLAVOURS,
    "stg_recipes": STG_RECIPES,
    "stg_sales_transactions": STG_SALES_TRANSACTIONS,
    "int_customers": INT_CUSTOMERS,
    "int_providers": INT_PROVIDERS,
    "int_flavours_scd2": INT_FLAVOURS_SCD2,
    "int_recipes": INT_RECIPES,
    "dim_customers": DIM_CUSTOMERS,
    "dim_providers": DIM_PROVIDERS,
    "dim_raw_materials": DIM_RAW_MATERIALS,
    "dim_ingredients": DIM_INGREDIENTS,
    "dim_flavours": DIM_FLAVOURS,
    "dim_recipes": DIM_RECIPES,
    "dim_date": DIM_DATE,
    "fct_sales_transactions": FCT_SALES_TRANSACTIONS,
    "fct_provider_inventory": FCT_PROVIDER_INVENTORY,
    "fct_recipe_composition": FCT_RECIPE_COMPOSITION,
    "top_customers": TOP_CUSTOMERS,
    "inventory_by_country": INVENTORY_BY_COUNTRY,
    "flavour_history": FLAVOUR_HISTORY,
    "sales_by_quarter": SALES_BY_QUARTER,
    "top_flavours": TOP_FLAVOURS,
    "recipe_flavour_usage": RECIPE_FLAVOUR_USAGE,
    "sales_flavour_as_of": SALES_FLAVOUR_AS_OF,
    "recipe_ratio_violations": RECIPE_RATIO_VIOLATIONS,
    "recipe_orphan_ingredients": RECIPE_ORPHAN_INGREDIENTS,
    "ingredients_without_provider": INGREDIENTS_WITHOUT_PROVIDER,
    "sales_outside_calendar": SALES_OUTSIDE_CALENDAR,
    "current_flavours": CURRENT_FLAVOURS,
    "scd2_change_stats": SCD2_CHANGE_STATS,
    "provider_batch_diff": PROVIDER_BATCH_DIFF,
    "flavour_scd2_all_batches": FLAVOUR_SCD2_ALL_BATCHES,
    "customer_scd2_history": CUSTOMER_SCD2_HISTORY,
    "dq_duplicate_transactions": DQ_DUPLICATE_TRANSACTIONS,
    "dq_exact_duplicates": DQ_EXACT_DUPLICATES,
    "late_sales_by_batch": LATE_SALES_BY_BATCH,
    "generation_date_audit": GENERATION_DATE_AUDIT,
    "row_count_audit": ROW_COUNT_AUDIT,
    "raw_ingest": RAW_INGEST,
    "staging_build": STAGING_BUILD,
    "intermediate_build": INTERMEDIATE_BUILD,
    "marts_build": MARTS_BUILD,
    "warehouse_build": WAREHOUSE_BUILD,
    "table_overwrite": TABLE_OVERWRITE,
    "customer_incremental_upsert": CUSTOMER_INCREMENTAL_UPSERT,
    "sales_fact_incremental_merge": SALES_FACT_INCREMENTAL_MERGE,
    "sales_stream_fact": SALES_STREAM_FACT,
    "sales_stream_quarterly_totals": SALES_STREAM_QUARTERLY_TOTALS,
    "dq_primary_key": DQ_PRIMARY_KEY,
    "dq_foreign_key": DQ_FOREIGN_KEY,
    "dq_foreign_key_current": DQ_FOREIGN_KEY_CURRENT,
    "dq_known_orphans": DQ_KNOWN_ORPHANS,
    "dq_scd2_one_current": DQ_SCD2_ONE_CURRENT,
    "dq_scd2_validity": DQ_SCD2_VALIDITY,
    "dq_scd2_continuity": DQ_SCD2_CONTINUITY,
    "dq_ratio_sum": DQ_RATIO_SUM,
    "dq_range": DQ_RANGE,
    "dq_known_anomaly": DQ_KNOWN_ANOMALY,
    "dq_row_count": DQ_ROW_COUNT,
    "dq_distinct_count": DQ_DISTINCT_COUNT,
    "dq_suite": DQ_SUITE,
    "sales_restatement_by_batch": SALES_RESTATEMENT_BY_BATCH,
    "flavour_abc_classes": FLAVOUR_ABC_CLASSES,
    "provider_supply_risk": PROVIDER_SUPPLY_RISK,
    "facts_quarantine_load": FACTS_QUARANTINE_LOAD,
}
