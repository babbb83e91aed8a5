"""Identity stitching: browser GUIDs linked through shared signed-in member ids (tuid).

Connected components of the bipartite GUID--tuid graph. All GUIDs of a tuid are
linked to the smallest of them, which keeps the components and leaves one link
per (GUID, tuid) pair; ``voyagelog.operators.components`` then finds the
components in a number of rounds that grows with the logarithm of the longest
chain. The final label of a GUID is the smallest GUID of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagelog.functions.messages import MESSAGES_CTE_SQL
from voyagelog.operators.components import connected_components
from voyagelog.session import materialize
from voyagelog.sources import archive as src


def member_links(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ``(guid, tuid)`` links from messages with a real member id."""
    msgs = src.messages(spark, root, ["guid", "tuid"], columns=[])
    return (msgs.where(F.col("guid").isNotNull() & F.col("tuid").isNotNull()
                       & (F.col("tuid") != "") & (F.col("tuid") != "-1"))
            .select("guid", "tuid").distinct())


def link_components(edges: DataFrame) -> DataFrame:
    """``guid, label``: the smallest GUID reachable from each GUID through shared tuids."""
    hubs = edges.groupBy("tuid").agg(F.min("guid").alias("hub"))
    found = connected_components(edges.join(hubs, "tuid").select("guid", "hub"), "guid", "hub")
    return found.select(F.col("node").alias("guid"), F.col("component").alias("label"))


def identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Per linked GUID: its cluster (smallest GUID in the component) and the cluster's size."""
    edges = materialize(member_links(spark, root), "member-links")
    labels = link_components(edges)
    sizes = (edges.join(labels, "guid").groupBy("label")
             .agg(F.countDistinct("guid").alias("cluster_guids"), F.countDistinct("tuid").alias("cluster_tuids")))
    return (labels.join(sizes, "label")
            .select("guid", F.col("label").alias("cluster_id"), "cluster_guids", "cluster_tuids"))


IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE {MESSAGES_CTE_SQL},
e AS (SELECT DISTINCT guid, json_extract_string(line, '$.context.user.tuid') AS tuid FROM msgs
      WHERE is_object AND guid IS NOT NULL AND json_extract_string(line, '$.context.user.tuid') IS NOT NULL
        AND json_extract_string(line, '$.context.user.tuid') NOT IN ('', '-1')),
reach(guid, other) AS (
  SELECT DISTINCT guid, guid FROM e
  UNION
  SELECT r.guid, e2.guid FROM reach r JOIN e e1 ON r.other = e1.guid JOIN e e2 ON e1.tuid = e2.tuid
),
c AS (SELECT guid, min(other) AS cluster_id FROM reach GROUP BY guid)
SELECT c.guid, c.cluster_id,
  (SELECT count(*) FROM c c2 WHERE c2.cluster_id = c.cluster_id) AS cluster_guids,
  (SELECT count(DISTINCT e.tuid) FROM e JOIN c c3 ON e.guid = c3.guid WHERE c3.cluster_id = c.cluster_id) AS cluster_tuids
FROM c
"""
