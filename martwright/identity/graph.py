"""Identity graph of email addresses and anonymous browser IDs, linked by logins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.models.star import open_star
from martwright.operators.components import connected_components
from martwright.operators.frames import union_all
from martwright.operators.skew import HotKeys, look_up
from martwright.registry import job
from martwright.storage.scratch import materialize


def build_identity_clusters(staged: DataFrame) -> DataFrame:
    """Return each email and browser ID seen in a login, with its cluster ID and cluster size.

    Each browser is first mapped to the minimum email used on it. Most browsers have only one email,
    so connected components runs on a graph that is a small fraction of the logins.
    """
    logins = materialize(
        staged.select("anonymous_id", "customer_email").dropna().distinct()
    )
    min_email = F.min("customer_email").alias("node")
    browsers = materialize(logins.groupBy("anonymous_id").agg(min_email))
    edges = look_up(
        logins, browsers, "anonymous_id", spread_by=F.hash("customer_email")
    )
    components = connected_components(
        edges.selectExpr("customer_email AS a", "node AS b")
    )

    identifiers = union_all(
        [
            logins.selectExpr(
                "'email' AS id_kind",
                "customer_email AS id_value",
                "customer_email AS node",
            ).distinct(),
            browsers.selectExpr(
                "'anonymous_id' AS id_kind", "anonymous_id AS id_value", "node"
            ),
        ]
    )
    labeled_ids = look_up(identifiers, components, "node", spread_by=F.hash("id_value"))
    members = materialize(
        labeled_ids.withColumn("component", F.coalesce("component", "node"))
    )
    is_email = F.col("id_kind") == "email"
    clusters = members.groupBy(F.col("component").alias("cluster")).agg(
        F.min("node").alias("cluster_id"),
        F.count_if(is_email).alias("email_count"),
        F.count_if(~is_email).alias("device_count"),
    )
    # A default browser ID links many users into one huge cluster, which skews the join.
    hot_keys = HotKeys.of(members, "component")
    joined = hot_keys.left_join(
        members, clusters, ("component", "cluster"), F.hash("id_value")
    )
    return joined.drop("node", "component", "cluster")


@job
def identity_graph(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster emails and browser IDs that are transitively connected by logins."""
    return build_identity_clusters(open_star(spark, source_dir).stg_web_events)
