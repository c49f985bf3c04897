"""Command line: rank the pages of a title folder and a link folder.

    python -m linkrank <titles> <links> <out> [--steps 26]

The session comes from the usual Spark settings (``spark-defaults.conf`` or
``PYSPARK_SUBMIT_ARGS``: master, executors, memory), not from this program;
``spark.checkpoint.dir`` must name shared storage. The job writes
``<out>/WithoutTaxation`` and ``<out>/WithTaxation`` as ranking text and
``<out>/MalformedLinkLines``, and fails if ``<out>`` exists.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from linkrank import STEPS
from linkrank.plans.job import pagerank_job


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="linkrank",
        description="Rank pages with and without damping and write both rankings as text.",
    )
    parser.add_argument("titles", help="file, folder or glob of title lines; the id is the line's position")
    parser.add_argument("links", help="file, folder or glob of link lines 'src: dst dst ...'")
    parser.add_argument("out", help="new output folder")
    parser.add_argument("--steps", type=int, default=STEPS, help="number of steps (default 26)")
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName("linkrank").getOrCreate()
    pagerank_job(spark, args.titles, args.links, args.out, args.steps)


if __name__ == "__main__":
    main()
