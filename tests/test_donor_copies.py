import re

from pyspark.sql.functions import lit

from tabulark.operators import neighbors
from tabulark.operators.cells import NO_REQUIRED_COLUMN
from tests.helpers import rows


def test_donor_deduplication_sorts_by_hash_and_handles_collisions(table, monkeypatch):
    original_checkpoint = neighbors.checkpoint
    plans = []

    def spy_checkpoint(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(neighbors, "checkpoint", spy_checkpoint)
    # Spark's hash function skips nulls, so all of these points collide.
    donors_df = table(
        "id long, point array<double>",
        [1, [5.0, None]],
        [2, [5.0, None]],
        [3, [None, 5.0]],
    )
    result = neighbors.find_nearest_donors(
        donors_df.withColumn("need", lit(NO_REQUIRED_COLUMN)), donors_df, 2, 1
    )
    assert rows(result.nearest, "query_id", "donor_id") == [(1, 1), (3, 3)]
    assert set(re.findall(r"Sort \[(\w+).*point", "".join(plans))) == {"hash"}
