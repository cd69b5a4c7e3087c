"""Graph analysis of users linked by shared devices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    length,
    lit,
    substr,
    when,
)

from tillwatch.operators.graph import connected_components, nearest_sources
from tillwatch.operators.joins import lookup_join
from tillwatch.plans.risk.verdicts import with_verdict
from tillwatch.sources.workspace import materialize


def _user_device_pairs(payments: DataFrame) -> DataFrame:
    """Return distinct user-device pairs with the device's ``first_user`` and ``shared`` flag.

    ``second_user`` is set for devices with exactly two users. An empty fingerprint is not a device.
    """
    pairs = payments.select(
        "user_id", col("device_fingerprint").alias("device")
    ).distinct()
    devices = (
        pairs.filter(col("device") != "")
        .groupBy("device")
        .agg(
            F.min("user_id").alias("first_user"),
            when(count("*") == 2, F.max("user_id")).alias("second_user"),
            (count("*") > 1).alias("shared"),
        )
    )
    return materialize(lookup_join(pairs, devices, ["device"], "left"), "device-uses")


def find_device_rings(payments: DataFrame) -> DataFrame:
    """Assign each user to a ring: a connected component identified by its smallest user id.

    Linking a device's users to its first user connects them without generating all pairwise edges.
    """
    pairs = _user_device_pairs(payments)
    edges = pairs.filter("shared").select(
        col("user_id").alias("node"), col("first_user").alias("neighbour")
    )
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    members = (
        pairs.groupBy("user_id")
        .agg(count_if(col("user_id") == col("first_user")).alias("devices"))
        .join(components, "user_id", "left")
        .withColumn("ring_id", coalesce("component", "user_id"))
    )
    ring_sizes = members.groupBy("ring_id").agg(
        count("*").alias("ring_users"), F.sum("devices").alias("ring_devices")
    )
    return lookup_join(members, ring_sizes, ["ring_id"]).select(
        "user_id", "ring_id", "ring_users", "ring_devices"
    )


def distance_to_fraud(payments: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each user's ``hops`` to the nearest user with confirmed fraud, or null if unreachable.

    The graph is bipartite, with user and shared-device nodes distinguished by prefix, so a hop is
    two edges. Devices shared by exactly the same two users collapse into one node, so a chain of
    user pairs remains a simple path.
    """

    def to_node_id(prefix: str, column: Column | str) -> Column:
        return concat(lit(prefix), column)

    def to_user_id(column: str) -> Column:
        return substr(column, lit(2))

    pairs = _user_device_pairs(payments)
    user_node = to_node_id("u", "user_id").alias("node")
    user_pair_key = concat(length("first_user"), lit(":"), "first_user", "second_user")
    device_node = coalesce(
        to_node_id("c", user_pair_key), to_node_id("d", "device")
    ).alias("neighbour")
    edges = pairs.filter("shared").select(user_node, device_node)
    fraud_nodes = with_verdict(payments, labels).filter("verdict").select(user_node)
    distances = (
        nearest_sources(edges, fraud_nodes)
        .filter(col("node").startswith("u"))
        .select(
            to_user_id("node").alias("user_id"),
            (col("distance") / 2).cast("int").alias("hops"),
            to_user_id("source").alias("nearest_confirmed"),
        )
    )
    return pairs.select("user_id").distinct().join(distances, "user_id", "left")
