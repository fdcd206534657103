"""Job entry points that run the corpus operators with their production settings.

Each job takes a Spark session and a folder with ``documents.parquet`` and ``embeddings.parquet``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedesk.llm.embedding_dedup import SearchConfig, find_near_duplicate_vectors
from ridedesk.llm.jaccard_join import find_similar_documents
from ridedesk.llm.language import identify_language, train_language_model
from ridedesk.llm.packing import pack_pieces, tokenize_and_split
from ridedesk.llm.quality import score_quality, train_quality_model
from ridedesk.llm.secret_examples import generate_synthetic_findings
from ridedesk.llm.secrets import scan_secrets, train_secret_forest
from ridedesk.llm.sentence_pieces import PieceModel, encode_pieces
from ridedesk.llm.substring_dedup import remove_repeated_passages
from ridedesk.llm.suffix_array_dedup import remove_repeated_bytes
from ridedesk.llm.token_ids import TokenizerFile

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's local path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def find_embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster vectors within each label at cosine similarity >= 0.98 and flag the ones to keep."""
    clustered = find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), SearchConfig(threshold=0.98)
    )
    return clustered.select(
        "vec_id", "n_links", "component_id", "kept", "audited_recall"
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all 200-byte substrings that occur more than once and return per-document stats."""
    return remove_repeated_bytes(read_table(spark, folder), min_bytes=200).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word sequences seen in an earlier document and return per-document stats."""
    normalized_text = F.regexp_replace(
        F.coalesce("kept_text", F.lit("")), r"[\t-\r]\s*| \s+", " "
    )
    return remove_repeated_passages(read_table(spark, folder), min_words=13).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized_text), 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.9 over 3-word shingles."""
    clustered = find_similar_documents(
        read_table(spark, folder), shingle_words=3, threshold=0.9
    )
    return clustered.select("doc_id", "n_shingles", "component_id")


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize with byte-level BPE into checksummed pieces of at most the sequence length."""
    tokenizer = TokenizerFile.read(tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    pieces = tokenize_and_split(docs, tokenizer, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def build_packing_layout(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute the position of each document piece in packed 2,048-token sequences."""
    pieces = tokenize_with_checksums(read_table(spark, folder), tokenizer_dir)
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def encode_sentencepiece_ids(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    model = PieceModel.read(tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    n_tokens = F.array_size("ids").cast("long").alias("n_tokens")
    encoded = encode_pieces(read_table(spark, folder), model)
    return encoded.select("doc_id", n_tokens, "ids", "round_trip")


def detect_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the locations of credentials in each document, along with its redacted text."""
    forest = train_secret_forest(generate_synthetic_findings(spark))
    scanned = scan_secrets(read_table(spark, folder), forest, path="source")
    n_secrets = F.size("secrets").cast("long").alias("n_secrets")
    return scanned.select(
        "doc_id", "n_candidates", n_secrets, "secrets", "redacted_text"
    )


def compute_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each document's probability of being usable prose with a weakly supervised model."""
    docs = read_table(spark, folder)
    scored = score_quality(docs, train_quality_model(docs))
    return scored.select("doc_id", "kept", "score", "weak_label")


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 25% from training to evaluate accuracy."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = read_table(spark, folder).withColumn("held_out", fold.eqNullSafe(2))
    predictions = identify_language(
        docs, train_language_model(docs.where(~F.col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "lang_family")
