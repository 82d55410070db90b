"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014).

The edge count never grows, and a path graph converges in a logarithmic number of steps. Each step
is materialized to truncate the lineage. This leaves plain shuffle joins, whose skewed keys adaptive
query execution (AQE) can split.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, greatest, least

from legwork.sources.frames import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with the minimum node id of its `component`.

    The minimum node of each component and nodes with no edge to another node are omitted.
    """
    node_cols = pairs.columns
    edges_df = pairs.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    while True:
        edges_df = materialize(edges_df.filter("high != low").distinct()).rows
        nodes = materialize(
            edges_df.selectExpr("stack(2, high, low, low, low) AS (node, other)")
            .groupBy("node")
            .agg(F.min("other").alias("component"), count("*").alias("degree")),
            unsettled=count_if(expr("component < node AND degree > 1")),
        )
        if not nodes.metrics["unsettled"]:
            return nodes.rows.filter("component < node").drop("degree")
        large_star_df = materialize(
            edges_df.join(nodes.rows, expr("low = node")).selectExpr(
                "high", "component AS low"
            )
        ).rows
        min_neighbour_df = materialize(
            large_star_df.groupBy("high").agg(F.min("low").alias("least"))
        ).rows
        edges_df = large_star_df.join(min_neighbour_df, "high").selectExpr(
            "if(low = least, high, low) AS high", "least AS low"
        )
