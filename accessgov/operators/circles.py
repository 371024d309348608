"""Group applications that are linked by shared reviewers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    isnull,
    lit,
    substr,
    when,
)

from accessgov.functions.text import normalize_email, is_real_email
from accessgov.scale.components import connected_components
from accessgov.scale.joins import skew_join

# Node id prefixes that identify the node type.
_APP, _REVIEWER = "a", "r"


def find_review_circles(connections: DataFrame) -> DataFrame:
    """Assign each application to a review circle: its connected component in the application-reviewer graph.

    Reviewers are modelled as nodes, so a reviewer of a million applications adds a million edges rather than
    one per pair of applications. A connection without a reviewer becomes a self-loop on its application.
    """
    email = normalize_email("reviewed_by")
    app_node = concat(lit(_APP), "app_id")
    target_node = when(is_real_email(email), concat(lit(_REVIEWER), email)).otherwise(
        app_node
    )
    edges = connections.dropna(subset="app_id").select(
        app_node.alias("a"), target_node.alias("b")
    )

    app_id = when(col("node").startswith(_APP), substr("node", lit(2)))
    members = connected_components(edges).select("component", app_id.alias("app_id"))
    circles = members.groupBy("component").agg(
        F.min("app_id").alias("circle_id"),
        count("app_id").alias("circle_apps"),
        count_if(isnull("app_id")).alias("circle_reviewers"),
    )
    return skew_join(
        members.dropna(subset="app_id"), circles, "component", "inner"
    ).drop("component")
