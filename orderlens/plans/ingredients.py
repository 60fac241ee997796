"""Topping analyses: recipes, popular extras and exclusions, stock usage, tickets.

Topping lists are text such as '4, 11'. NULL, '' and exactly 'null' are
empty lists; anything else is split on ', ' into ids, and an element that
is not a topping id simply matches nothing.

Counts first reduce the lines to distinct list values: a feed with millions of
pizzas holds few distinct lists, so each is taken apart once and weighted by
its count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import columns as C
from orderlens.operators.ranking import top_k, top_with_ties
from orderlens.plans.deliveries import delivered_lines
from orderlens.sources.tables import open_tables


def with_topping_names(df: DataFrame, toppings: DataFrame, **lists: str) -> DataFrame:
    """``df`` with a column of topping names, joined by ', ', for each ``name=list column``.

    Names keep the list's order and repeats; unknown ids are skipped. A list
    without a known topping gives an empty text. The names come from one
    small map that is read once, so no row is moved.
    """
    entries = F.collect_list(F.struct("topping_id", "topping_name"))
    names = toppings.where(F.col("topping_id").isNotNull()).agg(F.map_from_entries(entries)).scalar()

    def named(ids: str):
        found = F.transform(C.id_list(ids), lambda i: F.try_element_at(F.col("_names"), i))
        return F.array_join(F.filter(found, lambda n: n.isNotNull()), ", ")

    return df.withColumn("_names", names).withColumns({n: named(c) for n, c in lists.items()}).drop("_names")


def recipe_ingredients(recipes: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """Each recipe's topping names, in recipe order, as one ', '-joined string."""
    return (with_topping_names(recipes, toppings, standard_ingredients="toppings")
            .join(names, "pizza_id").select("pizza_name", "standard_ingredients"))


def _element_counts(lines: DataFrame, column: str, toppings: DataFrame, out: str) -> DataFrame:
    per_list = lines.groupBy(column).agg(F.count(F.lit(1)).alias("lines"))
    elements = per_list.select("lines", F.explode(C.id_list(column)).alias("topping_id"))
    return (elements.join(toppings.select("topping_id", "topping_name"), "topping_id")
            .groupBy("topping_name").agg(F.sum("lines").alias(out)))


def top_extra(lines: DataFrame, toppings: DataFrame, k: int = 1) -> DataFrame:
    """The topping added most often as an extra (cancelled orders included)."""
    counts = _element_counts(lines, "extras", toppings, "times_added")
    return top_k(counts, [F.col("times_added").desc(), F.col("topping_name").asc()], k)


def top_exclusion(lines: DataFrame, toppings: DataFrame, k: int = 1) -> DataFrame:
    """The topping excluded most often (cancelled orders included)."""
    counts = _element_counts(lines, "exclusions", toppings, "times_excluded")
    return top_k(counts, [F.col("times_excluded").desc(), F.col("topping_name").asc()], k)


def ingredient_usage(lines: DataFrame, raw_deliveries: DataFrame, recipes: DataFrame,
                     toppings: DataFrame) -> DataFrame:
    """Toppings used by delivered pizzas, after exclusions and extras.

    A recipe topping is used once unless the line excludes it; every extra
    adds one use. Every topping is listed, with 0 when unused.
    """
    combos = (delivered_lines(lines, raw_deliveries)
              .groupBy("pizza_id", "exclusions", "extras").agg(F.count(F.lit(1)).alias("lines")))
    with_recipe = combos.join(
        recipes.select("pizza_id", C.id_list("toppings").alias("standard")), "pizza_id", "left")
    excluded = C.id_list("exclusions")
    kept = F.filter(F.coalesce(F.col("standard"), F.array().cast("array<int>")),
                    lambda t: ~F.coalesce(F.array_contains(excluded, t), F.lit(False)))
    used = with_recipe.select("lines", F.explode(F.concat(kept, C.id_list("extras"))).alias("topping_id"))
    totals = used.groupBy("topping_id").agg(F.sum("lines").alias("times_used"))
    return (toppings.select("topping_id", "topping_name").join(totals, "topping_id", "left")
            .select("topping_id", "topping_name",
                    F.coalesce("times_used", F.lit(0)).cast("bigint").alias("times_used")))


def topping_swaps(lines: DataFrame, names: DataFrame, toppings: DataFrame, k: int = 5) -> DataFrame:
    """Each pizza type's ``k`` most common swaps of one topping for another, ties kept.

    A line that excludes one topping and adds a different one holds that
    swap once, however often it lists them; cancelled orders count.
    """
    combos = (lines.where(C.is_present("exclusions") & C.is_present("extras"))
              .groupBy("pizza_id", "exclusions", "extras").agg(F.count(F.lit(1)).alias("lines")))
    swaps = (combos.select("pizza_id", "lines", C.id_list("extras").alias("added"),
                           F.explode(F.array_distinct(C.id_list("exclusions"))).alias("excluded_id"))
             .select("pizza_id", "lines", "excluded_id", F.explode(F.array_distinct("added")).alias("added_id"))
             .where("excluded_id != added_id")
             .groupBy("pizza_id", "excluded_id", "added_id").agg(F.sum("lines").alias("times_swapped")))
    for side in ("excluded", "added"):
        swaps = swaps.join(toppings.select(F.col("topping_id").alias(f"{side}_id"),
                                           F.col("topping_name").alias(f"{side}_name")), f"{side}_id")
    known = swaps.join(names.select("pizza_id", "pizza_name"), "pizza_id")
    return (top_with_ties(known, "pizza_id", F.col("times_swapped").desc(), k, rank="rank")
            .select("pizza_id", "pizza_name", "excluded_id", "excluded_name", "added_id", "added_name",
                    "rank", "times_swapped"))


def _ticket_part(label: str, names: str):
    """``label`` followed by the names, or nothing when no name is known."""
    return F.when(F.col(names) != "", F.concat(F.lit(label), F.col(names))).otherwise(F.lit(""))


def kitchen_tickets(lines: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """A readable ticket per order line: pizza name, exclusions and extras.

    'Smokehouse - Exclude Basil - Extra Rocket, Rocket'. Each part appears
    only when at least one of its ids names a topping; the ticket is NULL
    when the pizza type is unknown. Order lines are read once and not moved.
    """
    rows = (with_topping_names(lines.select("order_id", "pizza_id", "exclusions", "extras"), toppings,
                               excluded="exclusions", added="extras")
            .join(names.select("pizza_id", "pizza_name"), "pizza_id", "left"))
    ticket = F.concat(F.col("pizza_name"), _ticket_part(" - Exclude ", "excluded"),
                      _ticket_part(" - Extra ", "added"))
    return rows.select("order_id", "pizza_id", ticket.alias("ticket"))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def run_recipe_ingredients(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return recipe_ingredients(t.pizza_recipes, t.pizza_names, t.pizza_toppings)


def run_top_extra(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return top_extra(t.customer_orders, t.pizza_toppings)


def run_top_exclusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return top_exclusion(t.customer_orders, t.pizza_toppings)


def run_ingredient_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return ingredient_usage(t.customer_orders, t.runner_orders, t.pizza_recipes, t.pizza_toppings)


def run_kitchen_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return kitchen_tickets(t.customer_orders, t.pizza_names, t.pizza_toppings)


def run_topping_swaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return topping_swaps(t.customer_orders, t.pizza_names, t.pizza_toppings)
