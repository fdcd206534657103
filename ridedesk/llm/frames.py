"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridedesk.llm.texts import split_by_bytes
from ridedesk.operators.frames import prevent_inlining, alias_columns
from ridedesk.runtime.scratch import materialize, materialize_measuring
from ridedesk.runtime.session import overridden, parallelism, trim_native_memory

# Documents with a null id sort last.
MAX_RANK = 2**63 - 1
DOCUMENT_KEY = ("rank", "row_hash")

_PHASE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_SAMPLE_HASH_RANGE = 2**53


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared scratch storage and let Spark clean up its shuffle files."""
    with _phase_context(df.sparkSession):
        return materialize(df)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Like :func:`stored`, but also compute a count or sum in the same pass (0 for empty input)."""
    with _phase_context(df.sparkSession):
        result, value = materialize_measuring(df, metric)
    return result, value or 0


def get_partition_count(df: DataFrame, total_size: float, target_size: int) -> int:
    """Return the partition count for ``target_size``, but no less than the session parallelism."""
    return max(parallelism(df.sparkSession), int(total_size // target_size) + 1)


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Compute a struct once per row and add its fields, replacing columns of the same names."""
    temp_col = temp_column_name(df)
    packed = df.withColumn(temp_col, prevent_inlining(struct))
    fields = packed.schema[temp_col].dataType.names
    return packed.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def document_key() -> dict[str, Column]:
    """Return a composite key that identifies a document even if ids are null or duplicated."""
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_RANK))
    return dict(zip(DOCUMENT_KEY, (rank, F.xxhash64(rank, "text"))))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the key and text of each document."""
    return docs.select(
        *(value.alias(name) for name, value in document_key().items()), "text"
    )


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    add_columns: Callable[[DataFrame, Column], DataFrame],
    number_copies: bool = False,
    keep_key: bool = False,
) -> DataFrame:
    """Left-join ``results`` on the document key and derive output columns with ``add_columns``.

    ``add_columns`` receives the joined DataFrame and the result row as a struct (null if
    unmatched). ``results`` must have at most one row per key. Duplicate texts with different ids
    have separate keys, and text is shuffled only if it is used downstream.

    ``number_copies`` adds a ``copy`` field to the struct: the row number within each key, ordered
    by the non-text columns. ``keep_key`` adds the join key to the output, so that grouping by it
    needs no extra shuffle.
    """
    result_col = temp_column_name(docs)
    join_keys = {result_col + name: value for name, value in document_key().items()}
    packed = results.select(
        *DOCUMENT_KEY, F.struct(*results.drop(*DOCUMENT_KEY).columns)
    )
    packed = packed.toDF(*join_keys, result_col).hint("shuffle_hash")
    joined = docs.withColumns(join_keys).join(packed, list(join_keys), "left")
    struct = F.col(result_col)
    if number_copies:
        window = Window.partitionBy(*join_keys).orderBy(
            F.to_json(non_text_struct(docs))
        )
        joined = joined.withColumn(f"{result_col}copy", F.row_number().over(window))
        struct = struct.withField("copy", F.col(f"{result_col}copy"))
    if keep_key:
        joined = joined.withColumns(
            {name: F.col(result_col + name) for name in DOCUMENT_KEY}
        )
    return add_columns(joined, struct).drop(*join_keys, result_col, f"{result_col}copy")


def non_text_struct(docs: DataFrame) -> Column:
    """Return a struct of all columns except ``text``, escaping their names."""
    return F.struct(
        *(f"`{name.replace('`', '``')}`" for name in docs.drop("text").columns)
    )


def with_group_total(
    df: DataFrame, key: str, row_id: str, amount: Column, output_col: str
) -> DataFrame:
    """Add the sum of ``amount`` per key to each row, salting the key to avoid skew."""
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(row_id), parallelism(df.sparkSession))
    )
    totals = (
        salted.groupBy(key, "_salt")
        .agg(F.sum(amount).alias(output_col))
        .withColumn(output_col, F.sum(output_col).over(Window.partitionBy(key)))
    )
    return salted.join(totals, [key, "_salt"]).drop("_salt")


def make_text_udf(
    make_batch_fn: Callable[[], Callable[..., pa.Array]],
    return_type: str,
    batch_bytes: int = 2**20,
) -> Callable[..., Column]:
    """Create an Arrow UDF over a text column and any extra columns, batched by text size.

    Texts are never split across batches. ``make_batch_fn`` runs once per task and returns the
    function to apply to each batch's Arrow columns.
    """

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            columns = batch.flatten()
            for row_slice in split_by_bytes(columns[0], batch_bytes):
                yield batch_fn(*(column[row_slice] for column in columns))

    udf = F.arrow_udf(compute, return_type)
    return lambda *columns: udf(F.struct(*columns))


def sample_texts_by_label(
    labelled: DataFrame, max_rows: int, features: Column
) -> DataFrame:
    """Return ``label`` and ``features`` for a class-balanced sample of distinct texts.

    Selects at most ``max_rows`` rows by text hash, so the sample is independent of ids and row
    order. The result is sorted by ``place`` and label.
    """
    counts = dict(labelled.groupBy("label").count().take(max_rows + 1))
    if len(counts) > max_rows:
        raise ValueError(f"a sample of {max_rows} rows can't cover all labels")
    count_by_label = F.create_map(*(F.lit(x) for item in counts.items() for x in item))
    hash_fraction = (
        F.pmod(F.xxhash64("text"), F.lit(_SAMPLE_HASH_RANGE)) / _SAMPLE_HASH_RANGE
    )
    # Approximate position of the row in a random ordering of the rows with its label.
    position = hash_fraction * (count_by_label[F.col("label")] if counts else F.lit(0))
    sampled = (
        labelled.where(position * len(counts) < max_rows)
        .select("label", "text")
        .distinct()
    )
    featurized = sampled.select(
        "label", *alias_columns(place=position, features=prevent_inlining(features))
    )
    return featurized.orderBy("place", "label").limit(max_rows)


@contextmanager
def _phase_context(spark: SparkSession) -> Iterator[None]:
    with overridden(spark, _PHASE_SETTINGS):
        yield
    trim_native_memory(spark)
