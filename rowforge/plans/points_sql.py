"""Reference SQL (DuckDB) for the point jobs, over a view named points (by brute force)."""

_PAIRS = r"""
pairs AS (
  SELECT a.point_id AS id_a, b.point_id AS id_b,
         sqrt(list_sum(list_transform(range(1, len(a.vec) + 1), lambda i: (a.vec[i] - b.vec[i]) ^ 2))) AS distance
  FROM points a JOIN points b ON a.point_id < b.point_id
)
"""

PAIRWISE_DISTANCES_SQL = "WITH " + _PAIRS + " SELECT id_a, id_b, distance FROM pairs WHERE distance <= 1.0"

CLOSEST_PAIR_SQL = "WITH " + _PAIRS + " SELECT id_a, id_b, distance FROM pairs ORDER BY distance, id_b, id_a LIMIT 1"

CLUSTER_DISTANCES_SQL = r"""
WITH c AS (SELECT point_id, vec, CAST(floor(vec[1] / 25.0) AS BIGINT) AS cluster FROM points)
SELECT a.cluster AS cluster_a, b.cluster AS cluster_b,
       min(sqrt(list_sum(list_transform(range(1, len(a.vec) + 1), lambda i: (a.vec[i] - b.vec[i]) ^ 2)))) AS distance
FROM c a JOIN c b ON a.cluster < b.cluster
GROUP BY ALL
"""

LINKAGE_CLUSTERS_AT_DISTANCE_SQL = "WITH RECURSIVE " + _PAIRS + r""",
edges AS (SELECT id_a AS u, id_b AS v FROM pairs WHERE distance <= 2.0
          UNION ALL SELECT id_b, id_a FROM pairs WHERE distance <= 2.0),
reach(start, node) AS (
  SELECT point_id, point_id FROM points
  UNION
  SELECT reach.start, edges.v FROM reach JOIN edges ON reach.node = edges.u
)
SELECT node AS point_id, min(start) AS cluster FROM reach GROUP BY node
"""
