"""Spark session configuration shared across tests."""

# Disable broadcast joins and partition coalescing so small inputs get the same plans as large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
