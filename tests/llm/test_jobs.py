import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import col, lit, repeat, xxhash64

from pricelake.llm.jobs import bounded_sample, make_batched_udf
from tests.comparing import assert_same_rows


def test_bounded_sample_selects_lowest_hashes_regardless_of_partitioning(spark):
    expected = spark.range(5000).orderBy(xxhash64("id")).limit(40)
    for n_partitions in (1, 13):
        assert_same_rows(
            bounded_sample(spark.range(5000, numPartitions=n_partitions), 40, "id"),
            expected,
        )


def test_batched_udf_preserves_row_alignment_across_slices(spark):
    def append_ids(texts: pa.Array, ids: pa.Array) -> pa.Array:
        assert len(texts) <= 4
        return pc.binary_join_element_wise(texts, ids.cast(pa.string()), "-")

    df = spark.range(50, numPartitions=1).withColumn(
        "text", repeat(lit("x"), col("id").cast("int"))
    )
    result_df = df.select(
        "id", make_batched_udf(append_ids, "string", budget=1000)("text", "id")
    )
    assert_same_rows(
        result_df, [(row_id, f"{'x' * row_id}-{row_id}") for row_id in range(50)]
    )


def test_bounded_sample_returns_all_rows_when_under_limit(spark):
    for n_rows in (0, 7):
        assert bounded_sample(spark.range(n_rows), 40, "id").count() == n_rows
