"""Greedy weighted set cover that makes all independent selections in parallel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from caregap.operators.columns import union_by_name
from caregap.operators.joins import lookup_join
from caregap.operators.ranking import ascending, descending, add_row_numbers
from caregap.session import materialize


def greedy_cover(reach: DataFrame) -> DataFrame:
    """Assign each ``item`` to a ``site``, given distinct pairs of them and the item's ``weight``.

    The result matches the sequential greedy algorithm, which repeatedly selects the site that
    covers the most uncovered weight, breaking ties by the lowest site. It also includes the site's
    ``gain``, ``n_items`` and ``position`` in the selection order. Weights must be positive and
    should sum without rounding error.

    Gains never increase. A site that ranks first for every one of its items will therefore be
    selected before any competing site, so each iteration selects all such sites at once.
    """
    assignments, uncovered_df = [], materialize(reach)
    while not assignments or not uncovered_df.isEmpty():
        gains_df = uncovered_df.groupBy("site").agg(
            F.sum("weight").alias("gain"), count("*").alias("n_items")
        )
        best_site_per_item_df = materialize(
            lookup_join(uncovered_df, gains_df, ["site"])
            .groupBy("item")
            .agg(F.min(struct(-col("gain"), "site", "gain", "n_items")).alias("best"))
            .select("item", "best.site", "best.gain", "best.n_items")
        )
        selected_sites_df = (
            best_site_per_item_df.groupBy("site", "n_items")
            .count()
            .filter("count = n_items")
        )
        assignments.append(
            lookup_join(
                best_site_per_item_df,
                selected_sites_df.select("site"),
                ["site"],
                "left_semi",
            )
        )
        uncovered_df = materialize(
            lookup_join(
                uncovered_df, assignments[-1].select("item"), ["item"], "left_anti"
            )
        )
    assigned_df = materialize(union_by_name(assignments))
    sites_df = assigned_df.select("site", "gain").distinct()
    ranked_sites_df = materialize(
        add_row_numbers(sites_df, [], descending("gain") + ascending("site"))
    )
    return lookup_join(assigned_df, ranked_sites_df.drop("gain"), ["site"])
