"""Edge records, last-write-wins frequencies and the property graph."""

from __future__ import annotations

from pyspark.sql import functions as F

from textloom.operators import graph as G


def test_edges_from_records_quarantines_unusable(spark):
    # Made-up edge records, some deliberately unusable.
    records = spark.createDataFrame(
        [("1", "ab", "c", 3), ("2", "", "c", 1), ("3", None, "c", 1), ("4", "a", "b", None),
         ("5", " ", "😀x", -1), ("6", "a", "b", 0)],
        "_id string, from string, to string, count long",
    )
    checked = G.edges_from_records(records)
    rows = {r["_id"]: (r["src"], r["dst"], r["weight"]) for r in checked.rows.collect()}
    assert rows == {"1": ("a", "c", 3), "5": (" ", "😀", -1), "6": ("a", "b", 0)}
    assert sorted(r["_id"] for r in checked.quarantine.collect()) == ["2", "3", "4"]
    merged = {(r["src"], r["dst"]): (r["weight"], r["n_records"]) for r in G.merge_edges(checked.rows).collect()}
    assert merged == {("a", "c"): (3, 1), (" ", "😀"): (-1, 1), ("a", "b"): (0, 1)}
    size = G.graph_size(checked.rows).first()
    assert (size["n_vertices"], size["n_edges"]) == (5, 3)


def _edge_info(spark):
    # Made-up edge-info records (seq, from, to, count, fromCount, toCount);
    # r4 and r5 carry deliberately invalid numbers.
    return spark.createDataFrame(
        [("r1", 1, "a", "b", "10", "5", "7"), ("r2", 2, "bx", "c", "11", "8", "2"), ("r3", 3, "c", "c", "12", "3", "4"),
         ("r4", 4, "d", "a", "1.5", "1", "1"), ("r5", 5, "a", "e", " 2 ", "１", "3")],
        "_id string, seq long, from string, to string, count string, fromCount string, toCount string",
    )


def test_frequency_lookup_last_write_wins(spark):
    checked = G.valid_edge_info(_edge_info(spark))
    assert sorted(r["_id"] for r in checked.quarantine.collect()) == ["r4", "r5"]
    lookup = {r["token"]: r["freq"] for r in G.frequency_lookup(checked.rows).collect()}
    assert lookup == {"a": 5, "b": 8, "c": 4}
    assert G.total_frequency(G.frequency_lookup(checked.rows)).first()["total"] == 17
    kept = G.edges_above(checked.rows.withColumnRenamed("count", "weight"), 10)
    assert sorted((r["src"], r["dst"]) for r in kept.collect()) == [("b", "c"), ("c", "c")]
    assert sorted(r["token"] for r in G.vertex_set(kept).collect()) == ["b", "c"]


def test_total_frequency_of_nothing_is_zero(spark):
    empty = spark.createDataFrame([], "token string, freq long")
    assert G.total_frequency(empty).first()["total"] == 0


def _people_graph(spark):
    people = spark.createDataFrame(
        [(3, "mira", "student"), (7, "tobias", "postdoc"), (5, "yusuf", "professor"), (2, "ingrid", "professor"),
         (7, "tobias", "visitor"), (8, None, "Postdoc"), (4, "loner", None)],
        "id long, name string, position string",
    )
    rels = spark.createDataFrame(
        [(3, 7, "Collaborator"), (5, 3, "Advisor"), (2, 5, "Colleague"), (5, 7, "PI"), (5, 9, None), (5, 7, "PI")],
        "src long, dst long, relation string",
    )
    return people, rels


def test_property_graph_defaults_and_duplicates(spark):
    people, rels = _people_graph(spark)
    v = {r["id"]: (r["name"], r["position"], r["present"]) for r in G.property_graph_vertices(people, rels).collect()}
    assert v[7] == ("tobias", "postdoc", True)  # smallest of the two rows
    assert v[9] == ("John Doe", "Missing", False)
    assert v[8] == (None, "Postdoc", True) and v[4] == ("loner", None, True)
    assert len(v) == 7
    postdocs = G.vertices_where(G.property_graph_vertices(people, rels), G.position_is("postdoc")).collect()
    assert [r["id"] for r in postdocs] == [7]


def test_triplets_render_lines(spark):
    people, rels = _people_graph(spark)
    t = G.triplets(G.property_graph_vertices(people, rels), rels)
    lines = sorted(r["text"] for r in t.collect())
    assert lines == sorted([
        "mira Collaborator tobias", "yusuf Advisor mira", "ingrid Colleague yusuf",
        "yusuf PI tobias", "yusuf PI tobias", "yusuf  John Doe",
    ])
    assert t.filter(F.col("dst") == 9).first()["dst_name"] == "John Doe"
