from haulmap.operators.nearest import NeighbourIndex
from tests.support.compare import rows


def test_task_processes_queries_in_batches(spark, task_rows):
    task_rows(30_000)
    points = spark.range(31_000).selectExpr("id", "double(id) AS x", "0D AS y")
    queries = spark.range(25_000).selectExpr(
        "id % 100 AS expected", "expected + 0.25D AS x", "1D AS y"
    )

    def summarise_batch(batch, neighbours):
        return {
            "nearest": neighbours.flatten().field("id"),
            "n_held": [len(batch)] * len(batch),
        }

    result_df = NeighbourIndex(points, ["id"]).summarise(
        queries, summarise_batch, "nearest bigint, n_held int"
    )
    [(n_correct, max_batch_size)] = rows(
        result_df.selectExpr("count_if(nearest = expected)", "max(n_held)")
    )
    assert n_correct == 25_000
    assert max_batch_size <= 10_000
