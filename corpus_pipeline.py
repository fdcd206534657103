"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input directory. All stages
except the last preserve their input columns, and extra columns pass through unchanged regardless
of name. Text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedesk.llm import jobs
from ridedesk.llm.frames import non_text_struct, stored
from ridedesk.llm.jaccard_join import find_similar_documents
from ridedesk.llm.language import (
    identify_language,
    text_has_letter,
    train_language_model,
)
from ridedesk.llm.packing import pack_pieces
from ridedesk.llm.secret_examples import generate_synthetic_findings
from ridedesk.llm.secrets import scan_secrets, train_secret_forest
from ridedesk.llm.substring_dedup import remove_repeated_passages
from ridedesk.runtime.scratch import release

MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus languages.

    The model is trained on rows with a language label; if there are none, only the letter check
    applies. A null ``lang`` is filled with the predicted language.
    """
    model = train_language_model(docs)
    scored_df = identify_language(_nest_columns(docs), model)
    is_known = F.col("score") >= MIN_LANGUAGE_SCORE if model else text_has_letter()
    return _restore_columns(
        docs, scored_df.where(is_known), lang=F.coalesce("row.lang", "lang_pred")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard similarity >= 0.8 on 5-word shingles), keeping the lowest id.

    Rows with the same id and text are deduplicated. Otherwise, rows with no id or words are kept.
    """
    similarity_df = find_similar_documents(
        _nest_columns(docs), shingle_words=5, threshold=0.8
    )
    return _restore_columns(docs, similarity_df.where("kept"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word spans seen in an earlier document; drop documents with all words removed.

    Null and empty texts are unchanged. Rows that share an id are not deduplicated against each
    other, and null ids sort last.
    """
    deduped_df = remove_repeated_passages(_nest_columns(docs), min_words=13)
    return _replace_text(
        docs, deduped_df.where("n_removed = 0 OR n_removed < n_words"), "kept_text"
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker without dropping any documents.

    Rows are scanned independently. Null text stays null; a null source counts as an unknown path.
    """
    forest = train_secret_forest(generate_synthetic_findings(spark))
    scanned_df = scan_secrets(_nest_columns(docs), forest, path="row.source")
    return _replace_text(docs, scanned_df, "redacted_text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk of token ids a position in a 2,048-token sequence.

    Duplicate rows and null ids are included. Null or empty text yields only the end-of-text token.
    """
    return pack_pieces(jobs.tokenize_with_checksums(docs), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = jobs.read_table(spark, sf_dir)
    to_release = []
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
        release(*to_release)
        to_release = [docs]
    return docs


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Nest non-text columns in a ``row`` struct to avoid name collisions with result columns."""
    return docs.select("doc_id", "text", non_text_struct(docs).alias("row"))


def _restore_columns(
    docs: DataFrame, nested_df: DataFrame, **overrides: Column
) -> DataFrame:
    """Flatten ``nested_df`` back to the columns of ``docs``, applying any ``overrides``."""
    columns = (
        {name: F.col("row")[name] for name in docs.columns}
        | {"text": F.col("text")}
        | overrides
    )
    return nested_df.select(*(columns[name].alias(name) for name in docs.columns))


def _replace_text(docs: DataFrame, nested_df: DataFrame, text_col: str) -> DataFrame:
    n_chars = F.length(text_col).cast("long")
    n_chars = F.when(F.col(text_col) != F.col("text"), n_chars).otherwise(
        F.col("row.n_chars")
    )
    return _restore_columns(docs, nested_df, text=F.col(text_col), n_chars=n_chars)
