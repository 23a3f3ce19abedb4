"""Which tables are small enough to go whole to every task."""

from pyspark.sql import functions as F

from lotwise.functions import dimension
from lotwise.session import materialize


def test_tables_of_many_ids_are_not_sent_to_every_task(spark):
    ids = materialize(spark.range(1_000_000).select(F.concat(F.lit("DG"), "id").alias("account_id")))
    assert dimension(ids) is ids
    few = ids.limit(10)
    assert dimension(materialize(few)) is not few
