"""The one-row graph profile agrees with the queries each of its counts is defined by."""

from __future__ import annotations

from pyspark.sql import functions as F

from linkrank.plans import catalog


def test_graph_summary_counts_match_their_queries(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    got = catalog.graph_summary(spark, folder).first().asDict()
    n = catalog.page_count(spark, folder).first()["n"]
    edges = catalog.edge_list(spark, folder)
    expected = {
        "pages": n,
        "link_lines": spark.read.parquet(f"{folder}/link_lines.parquet").count(),
        "malformed_lines": catalog.link_line_validation(spark, folder).count(),
        "orphan_lines": catalog.orphan_link_lines(spark, folder).count(),
        "graph_lines": catalog.graph_join(spark, folder).count(),
        "dead_ends": catalog.dead_end_pages(spark, folder).count(),
        "links": edges.count(),
        "self_links": edges.filter(F.col("dst") == F.col("src")).count(),
        "repeated_links": edges.count()
        - edges.select("file", "line_no", "dst").distinct().count(),
        "unknown_targets": edges.filter(~F.col("dst").between(1, n)).count(),
        "live_start": catalog.rank_init(spark, folder).count(),
        "live_after_1": catalog.rank_update(spark, folder).count(),
        "live_after_26": catalog.pagerank_untaxed(spark, folder).count(),
    }
    assert got == expected
