"""I-Match fingerprints implemented with built-in DataFrame functions only.

Very common terms carry no signal, and very rare ones are typos, names and dates. The terms in
between form the lexicon, and a hash of a document's sorted lexicon terms is unaffected by edits to
other terms. Additional signatures use random subsets of the lexicon, so editing a lexicon term
changes only some of them.

A large cluster of near duplicates inflates the document frequency of its own terms. Common terms
are therefore kept as a secondary lexicon for texts that consist mostly of them.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridedesk.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_texts,
    stored,
    join_document_results,
)
from ridedesk.operators.frames import prevent_inlining
from ridedesk.operators.joins import lookup_join

# Broadcast lexicons up to this size (64 MB as a hash table). Larger ones use a shuffle join.
MAX_BROADCAST_TERMS = 1_000_000

# The subsets are disjoint, and their sizes halve from 1/16 of the lexicon down to 1/1024.
# This way, some subsets contain only a few of a document's terms regardless of its length.
SUBSET_SIZES = 8
SUBSETS_PER_SIZE = 8

_SEPARATOR = "."
_SIGNATURE_DIGITS = 8


def build_lexicon(
    docs: DataFrame, min_idf: float = 0.0, max_idf: float = math.log(5_000)
) -> DataFrame:
    """Return each ``term`` whose ``idf``, ln(distinct texts / document frequency), is in range.

    A term is the 64-bit hash of a lowercased alphanumeric token, and must occur in at least two
    distinct texts. The defaults keep terms found in at least 0.02% of distinct texts, leaving
    :func:`fingerprint` to separate out the common ones.
    """
    num_texts = docs.select(F.xxhash64("text")).distinct().count()
    # Deduplicate texts by shuffling only their hash and distinct words.
    vocabulary = F.concat_ws(" ", F.array_distinct(_extract_words())).alias(
        "vocabulary"
    )
    texts = docs.select(F.xxhash64("text"), vocabulary).distinct()
    words = texts.select(F.explode(F.split("vocabulary", " ")).alias("word")).where(
        "word != ''"
    )
    frequencies = words.groupBy(F.xxhash64("word").alias("term")).count()
    idf = F.log(F.lit(num_texts) / F.col("count"))
    lexicon_terms = frequencies.where(
        (F.col("count") >= 2) & idf.between(min_idf, max_idf)
    )
    return stored(lexicon_terms.select("term", idf.alias("idf")))


def fingerprint(
    docs: DataFrame,
    lexicon: DataFrame,
    seed: int = 0,
    common_idf: float = math.log(2),
    keep_key: bool = False,
) -> DataFrame:
    """Add ``fingerprint``: the full-lexicon signature followed by one signature per subset.

    Terms with an IDF below ``common_idf`` (by default, those in over half of the texts) are
    included only when they outnumber the text's other lexicon terms.

    Signatures are dot-separated, and a signature is empty if the text has no terms in that subset.
    A text with no lexicon terms is hashed in full, so it matches only exact duplicates; null is
    treated as empty. Identical texts have identical fingerprints regardless of id. Texts are never
    truncated, empty input gives empty output, and other columns are preserved unless an output
    column has the same name.

    Signatures are recomputed on every action, so materialize the result before reusing it.
    ``keep_key`` adds the document key, by which the result is already partitioned.
    """
    terms = select_keyed_texts(docs).select(
        *DOCUMENT_KEY, F.explode(_hash_terms()).alias("term")
    )
    term_lookup = lexicon.select("term", (F.col("idf") < common_idf).alias("is_common"))
    if lexicon.count() <= MAX_BROADCAST_TERMS:
        matched_terms = terms.join(F.broadcast(term_lookup), "term")
    else:
        matched_terms = lookup_join(terms, term_lookup, "term", "inner")
    # From here on, each term is represented by a seeded hash whose bits determine its subset.
    term_hash = F.hash("term", F.lit(seed))
    is_common = F.col("is_common")
    doc_terms = matched_terms.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.when(~is_common, term_hash)).alias("band"),
        F.collect_set(F.when(is_common, term_hash)).alias("common"),
    )
    extended_terms = F.when(
        F.size("common") > F.size("band"), F.concat("band", "common")
    )
    sorted_terms = F.sort_array(extended_terms.otherwise(F.col("band")))
    signatures = doc_terms.select(
        *DOCUMENT_KEY, prevent_inlining(sorted_terms).alias("terms")
    )
    # Not materialized, so that the join can reuse the existing partitioning by document key.
    signatures = signatures.select(
        *DOCUMENT_KEY, _build_signatures(F.col("terms")).alias("all")
    )

    text_digest = _digest(F.coalesce("text", F.lit("")))
    fallback = F.concat(
        text_digest, F.lit(_SEPARATOR * SUBSET_SIZES * SUBSETS_PER_SIZE)
    )
    return join_document_results(
        docs.withColumn("fingerprint", fallback),
        signatures,
        lambda df, result: df.withColumn(
            "fingerprint", F.coalesce(result["all"], "fingerprint")
        ),
        keep_key=keep_key,
    )


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Return the fraction of matching signatures (0 to 1), ignoring those empty on both sides."""
    signatures = (F.split(column, f"[{_SEPARATOR}]") for column in (first, second))
    matches = F.array_compact(
        F.zip_with(*signatures, lambda a, b: F.when(F.concat(a, b) != "", a == b))
    )
    return F.try_divide(
        F.array_size(F.array_remove(matches, False)), F.array_size(matches)
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)


def _hash_terms() -> Column:
    return F.array_distinct(
        F.transform(_extract_words(), lambda word: F.xxhash64(word))
    )


def _build_signatures(terms: Column) -> Column:
    def get_size_class(term: Column) -> Column:
        """Count trailing zeros in the upper 16 bits: 0 for half the terms, 1 for a quarter, etc."""
        bits = F.shiftrightunsigned(term, 16).bitwiseOR(1 << SUBSET_SIZES - 1)
        return F.bit_count(bits.bitwiseXOR(bits - 1)) - 1

    def bucketize(values: Column, num_buckets: int, bucket_fn) -> Column:
        bucket_ids = F.sequence(F.lit(0), F.lit(num_buckets - 1))
        return F.transform(
            bucket_ids, lambda n: F.filter(values, lambda value: bucket_fn(value) == n)
        )

    def hash_subset(subset: Column) -> Column:
        short_digest = F.right(_digest(subset), F.lit(_SIGNATURE_DIGITS))
        return F.when(F.size(subset) > 0, short_digest).otherwise("")

    subsets = F.transform(
        bucketize(terms, SUBSET_SIZES, get_size_class),
        lambda class_terms: bucketize(
            class_terms, SUBSETS_PER_SIZE, lambda term: F.pmod(term, SUBSETS_PER_SIZE)
        ),
    )
    return F.concat_ws(
        _SEPARATOR, _digest(terms), F.transform(F.flatten(subsets), hash_subset)
    )


def _digest(value: Column) -> Column:
    return F.lpad(F.hex(F.xxhash64(value)), 16, "0")
