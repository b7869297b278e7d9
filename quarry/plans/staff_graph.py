"""The staff property graph: employees as vertices, staff links as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph as G
from quarry.operators.influence import influence
from quarry.sources.tables import read_table

# Attributes of a vertex that names no employee.
UNKNOWN_VERTEX = {"name": "unknown", "role": "missing"}


def staff_vertices(spark: SparkSession, root: str) -> DataFrame:
    emp = read_table(spark, root, "employees")
    return emp.select(F.col("empno").alias("id"), F.col("ename").alias("name"), F.col("job").alias("role"))


def staff_edges(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staff_links")


def graph_build(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    return G.build_vertices(vertices, edges, UNKNOWN_VERTEX)


def graph_triplets(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    t = G.triplets(graph_build(vertices, edges), edges, ["name", "role"])
    label = F.concat_ws(" ", F.col("src_name"), F.coalesce(F.col("relation"), F.lit("?")), F.col("dst_name"))
    return t.select("src", "dst", "relation", "src_name", "src_role", "dst_name", "dst_role", label.alias("label"))


def graph_summary(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertex and edge counts, backward edges (src > dst) and manager vertices, as one row."""
    v = graph_build(vertices, edges).agg(
        F.count(F.lit(1)).alias("vertices"), F.count_if(F.col("role") == "MANAGER").alias("managers")
    )
    e = G.complete_edges(edges).select(
        F.struct(F.count(F.lit(1)).alias("edges"), F.count_if(F.col("src") > F.col("dst")).alias("backward")).alias("e")
    ).scalar()
    return v.select("vertices", e["edges"].alias("edges"), e["backward"].alias("backward_edges"), "managers")


def run_graph_build(spark, root):
    return graph_build(staff_vertices(spark, root), staff_edges(spark, root))


def run_graph_degrees(spark, root):
    return G.degrees(staff_edges(spark, root))


def run_graph_triplets(spark, root):
    return graph_triplets(staff_vertices(spark, root), staff_edges(spark, root))


def run_graph_pair_counts(spark, root):
    return G.pair_counts(staff_edges(spark, root))


def run_graph_summary(spark, root):
    return graph_summary(staff_vertices(spark, root), staff_edges(spark, root))


def run_staff_influence(spark: SparkSession, root: str) -> DataFrame:
    """Score of everyone in the staff graph by the links they receive."""
    return influence(staff_vertices(spark, root), staff_edges(spark, root))


# --- SQL stating each result (DuckDB dialect), checked by the tests ------------

GRAPH_BUILD_SQL = """
SELECT empno AS id, ename AS name, job AS role FROM employees
UNION ALL
SELECT id, 'unknown', 'missing' FROM (
  SELECT src AS id FROM staff_links WHERE src IS NOT NULL UNION SELECT dst FROM staff_links WHERE dst IS NOT NULL) x
WHERE id NOT IN (SELECT empno FROM employees)
"""

GRAPH_DEGREES_SQL = """
WITH e AS (SELECT src, dst FROM staff_links WHERE src IS NOT NULL AND dst IS NOT NULL),
     ids AS (SELECT src AS id FROM e UNION SELECT dst FROM e)
SELECT id, (SELECT count(*) FROM e WHERE e.dst = ids.id) AS in_degree,
       (SELECT count(*) FROM e WHERE e.src = ids.id) AS out_degree,
       (SELECT count(*) FROM e WHERE e.dst = ids.id) + (SELECT count(*) FROM e WHERE e.src = ids.id) AS degree
FROM ids
"""

GRAPH_TRIPLETS_SQL = f"""
WITH v AS ({GRAPH_BUILD_SQL})
SELECT l.src, l.dst, l.relation, s.name AS src_name, s.role AS src_role, d.name AS dst_name, d.role AS dst_role,
       concat_ws(' ', s.name, coalesce(l.relation, '?'), d.name) AS label
FROM staff_links l JOIN v s ON s.id = l.src JOIN v d ON d.id = l.dst
"""

GRAPH_PAIR_COUNTS_SQL = """
SELECT src, dst, count(*) AS links FROM staff_links WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY 1, 2
"""

GRAPH_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM ({GRAPH_BUILD_SQL}) v) AS vertices,
       (SELECT count(*) FROM staff_links WHERE src IS NOT NULL AND dst IS NOT NULL) AS edges,
       (SELECT count(*) FROM staff_links WHERE src IS NOT NULL AND dst IS NOT NULL AND src > dst) AS backward_edges,
       (SELECT count(*) FROM ({GRAPH_BUILD_SQL}) v WHERE role = 'MANAGER') AS managers
"""



def contact_network(employees: DataFrame, links: DataFrame) -> DataFrame:
    """One row per pair of people in contact, through reporting lines and staff links together.

    Direction doesn't matter, and a contact that both tables hold counts once.
    Contacts without two different ids are left out; a null relation reads '?'.
    """
    lines = employees.select(F.col("empno").alias("a"), F.col("mgr").alias("b"), F.lit("manages").alias("relation"))
    both = lines.union(links.select("src", "dst", F.coalesce("relation", F.lit("?"))))
    contacts = both.where("a <> b").select(F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"), "relation").distinct()
    pairs = contacts.groupBy("id_a", "id_b").agg(F.array_sort(F.collect_set("relation")).alias("relations"))
    return pairs.select("*", F.size("relations").alias("ties"), F.array_contains("relations", "manages").alias("reports"))


def run_staff_contact_network(spark: SparkSession, root: str) -> DataFrame:
    return contact_network(read_table(spark, root, "employees"), read_table(spark, root, "staff_links"))


STAFF_CONTACT_NETWORK_SQL = """
WITH c AS (SELECT empno a, mgr b, 'manages' relation FROM employees UNION SELECT src, dst, coalesce(relation, '?') FROM staff_links),
d AS (SELECT DISTINCT least(a, b) id_a, greatest(a, b) id_b, relation FROM c WHERE a <> b)
SELECT id_a, id_b, list_sort(list(relation)) relations, count(*)::int ties, bool_or(relation = 'manages') reports FROM d GROUP BY 1, 2
"""