import random
from collections import defaultdict

from ledgerpanel.llm.components import label_components


def test_merges_components_across_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    chain = list(range(80))
    star = list(range(100, 160))
    pairs = [[node, node + 1] for node in range(200, 240, 2)]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[-1], node) for node in star],
        *map(tuple, pairs * 2),
    ]
    random.Random(0).shuffle(edges)

    nodes_by_component = defaultdict(list)
    for node, component in label_components(
        spark.createDataFrame(edges).repartition(5)
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [chain, star, *pairs]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_empty_edge_list_has_no_components(spark):
    assert label_components(spark.createDataFrame([], "a long, b long")).collect() == []
