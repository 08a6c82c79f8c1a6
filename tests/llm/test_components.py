import random

from shelflift.llm.components import connected_components
from shelflift.session import create_local_dataframe, temporary_setting


def test_resolves_chain_and_star_graphs_across_partitions(spark):
    chain = random.Random(1).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 1300)),
        (7000, 7000),
        (None, 8000),
    ]
    with temporary_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        roots = connected_components(
            create_local_dataframe(spark, edges * 2, "a long, b long")
        ).collect()
    expected = [(node, -100) for node in range(-99, 100)] + [
        (node, 1000) for node in (*range(1001, 1300), 5000)
    ]
    assert sorted(roots) == expected
