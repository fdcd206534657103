"""Detect and redact credentials using only built-in DataFrame functions.

A high-recall regex extracts candidates, most of which are checksums, ids and placeholders. A random
forest, trained on labelled findings, removes those false positives. Its trees are evaluated as a
column expression, so a scan is a single pass over the texts without a shuffle.
"""

import string

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridedesk.llm.forest import Forest, fit_forest
from ridedesk.llm.frames import stored, temp_column_name
from ridedesk.operators.frames import prevent_inlining, alias_columns
from ridedesk.runtime.scratch import release

REDACTED = "[SECRET]"

# Words commonly found in identifiers and placeholders.
DICTIONARY = """
    access account admin api application auth backup base build cache change client code config
    connection content controller data default demo dev document dummy email env error event example
    factory fake file handler here home host http image index insert internal item key lib list
    local log main manager message module name node none null object page pass password path
    placeholder private process prod project public redacted release replace report request response
    sample secret server service session settings source src string system test todo token type
    update user util value version xxx your
""".split()
# Context keywords that indicate a credential or a benign value.
SECRET_KEYWORDS = "api_?key|auth|bearer|credential|key|passw(or)?d|pwd|secret|token"
BENIGN_KEYWORDS = (
    "checksum|commit|digest|etag|example|hash|id|integrity|md5|rev|sha\\d*|uuid|version"
)
# Key prefixes used by well-known issuers.
ISSUER_PREFIXES = (
    "-----BEGIN|AIza|AKIA|ASIA|eyJ|gh[opsur]_|github_pat_|glpat-|[rs]k[_-]|xox[abps]-"
)
# Path patterns for files that are likely or unlikely to contain real credentials.
SENSITIVE_PATHS = r"\.env|\.pem|config|credential|deploy|secret|settings"
BENIGN_PATHS = r"\.lock|\.md|\.sum|docs?/|example|fixture|test"

_CONTEXT_CHARS = 64

# Match a private key through its END line, regardless of content. If that line is missing, match
# the headers and body.
_PRIVATE_KEY_PATTERN = (
    r"-----BEGIN [A-Z\d ]{0,20}PRIVATE KEY(?: BLOCK)?-----(?:"
    r"(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z\d ]*+-----|"
    r"(?:(?:\s|\\[rn])*+[\w-]++: [^\r\n\\]*+)*+[\w+/=\s\\]*+)"
)
# A credential keyword and its separator. Whitespace is bounded because a lookbehind requires it.
_SECRET_PREFIX_PATTERN = rf"(?i:(?:{SECRET_KEYWORDS})(?:[\"']?\]?[ \t]{{0,24}}(?:=>|:=|[=:])| is )|bearer )[ \t]{{0,24}}"
# Any value after that prefix. The first lookbehind is cheap and short-circuits for most words.
_PREFIXED_VALUE_PATTERN = (
    r"(?<=[=:>\"' \t])(?=\S)(?<=[=:>\"'\t]|[=:> \t] |(?i: is |rer ))(?:"
    rf"(?<=\")(?<={_SECRET_PREFIX_PATTERN}\")(?:[^\"\\\r\n]|\\.)++|"
    rf"(?<=')(?<={_SECRET_PREFIX_PATTERN}')(?:[^'\\\r\n]|\\.)++|"
    rf"(?![=>\"'])(?<={_SECRET_PREFIX_PATTERN})(?!(?i:bearer) )[^\s\"',;&]++)"
)
_LONG_TOKEN_PATTERNS = (
    # A signed JSON Web Token (JWT).
    r"(?<![\w-])eyJ[\w-]++\.[\w-]++\.[\w-]++",
    # The password in a URL.
    r"(?<=:)(?<=://[\w.-]{1,40}:)[^\s\"'@/]{8,}+(?=@)",
    # A quoted or unquoted value after = or :.
    r"(?<=[=:>] {0,2}[\"'])[^\s\"']{8,}+(?=[\"'])",
    r"(?<==|[=:] )(?=[^\s\"',;&]{0,40}\d)[^\s\"',;&]{8,}+",
    # Any long token with a digit or uppercase letter after its first character.
    r"(?<![\w+/-])(?=[\w+/-]+?[\dA-Z])[\w+/-]{20,}+={0,2}",
)
_CANDIDATE_PATTERN = (
    rf"{_PRIVATE_KEY_PATTERN}|(?<![A-Za-z0-9])(?!\Q{REDACTED}\E)"
    rf"(?:{_PREFIXED_VALUE_PATTERN}|(?=\S{{8}})(?:{'|'.join(_LONG_TOKEN_PATTERNS)}))"
)


def train_secret_forest(
    findings: DataFrame,
    max_training_rows: int = 50_000,
    trees: int = 31,
    depth: int = 9,
) -> Forest:
    """Fit a random forest on at most ``max_training_rows`` labelled findings.

    A finding has ``path``, ``before``, ``candidate``, ``after`` and the boolean ``is_secret``. Rows
    with a null candidate or label are dropped, and other nulls are treated as empty strings. With
    no training data, the forest classifies every candidate as a secret.
    """
    input_cols = [F.col(name) for name in ("candidate", "before", "after", "path")]
    sample = stored(
        findings.dropna(subset=["candidate", "is_secret"])
        .select(*input_cols, "is_secret")
        .orderBy(F.xxhash64(*input_cols, "is_secret"))
        .limit(max_training_rows)
    )
    examples = sorted(
        sample.select(_extract_features(*input_cols), "is_secret").collect()
    )
    release(sample)
    features, is_secret = (
        np.array([row[column] for row in examples]) for column in (0, 1)
    )
    return fit_forest(features, is_secret, trees, depth)


def scan_secrets(
    docs: DataFrame, forest: Forest, path: str | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add ``n_candidates``, ``secrets`` and ``redacted_text``; ``path`` names the file path column.

    A candidate is a secret if its mean forest vote is at least ``threshold``. It is reported as
    ``start`` (zero-based character offset), ``length`` and ``score``, never by value, and replaced
    with ``[SECRET]``. Other text is unchanged; null text has no secrets and stays null. Rows are
    scanned independently, so duplicate rows and ids are allowed. Text is never truncated, empty
    input produces empty output, and existing columns are kept unless an output has the same name.
    """
    candidates_col, gaps_col, features_col, scores_col = (
        temp_column_name(docs) + suffix for suffix in "abcd"
    )
    text = F.coalesce("text", F.lit(""))
    file_path = F.col(path).cast("string") if path else F.lit("")

    def featurize(candidate: Column, i: Column) -> Column:
        return _extract_features(
            candidate, F.col(gaps_col)[i], F.col(gaps_col)[i + 1], file_path
        )

    def accumulate_secrets(acc: Column, i: Column) -> Column:
        start = acc["end"] + F.length(F.col(gaps_col)[i])
        length = F.length(F.col(candidates_col)[i])
        secret = F.struct(
            *alias_columns(start=start, length=length, score=F.col(scores_col)[i])
        )
        appended = F.when(
            F.col(scores_col)[i] >= threshold, F.array_append(acc["secrets"], secret)
        )
        return F.struct(
            *alias_columns(
                end=start + length, secrets=appended.otherwise(acc["secrets"])
            )
        )

    def redact_candidate(candidate: Column, score: Column) -> Column:
        return F.when(score >= threshold, REDACTED).otherwise(candidate)

    scored = (
        docs.withColumn(
            candidates_col,
            prevent_inlining(F.regexp_extract_all(text, F.lit(_CANDIDATE_PATTERN), 0)),
        )
        .withColumn(
            gaps_col,
            prevent_inlining(
                F.when(F.size(candidates_col) > 0, F.split(text, _CANDIDATE_PATTERN))
            ),
        )
        .withColumn(features_col, F.transform(candidates_col, featurize))
        .withColumn(
            scores_col, prevent_inlining(F.transform(features_col, forest.score))
        )
    )
    empty_secrets = F.array().cast(
        "array<struct<start: int, length: int, score: double>>"
    )
    secrets = F.aggregate(
        F.transform(candidates_col, lambda _, i: i),
        F.struct(*alias_columns(end=F.lit(0), secrets=empty_secrets)),
        accumulate_secrets,
    )["secrets"]
    replacements = F.zip_with(candidates_col, scores_col, redact_candidate)
    segments = F.zip_with(
        gaps_col,
        replacements,
        lambda gap, replacement: F.concat_ws("", gap, replacement),
    )
    redacted = F.when(F.array_max(scores_col) >= threshold, F.array_join(segments, ""))
    return scored.withColumns(
        {
            "n_candidates": F.size(candidates_col).cast("long"),
            "secrets": secrets,
            "redacted_text": redacted.otherwise(F.col("text")),
        }
    ).drop(candidates_col, gaps_col, features_col, scores_col)


def _extract_features(
    candidate: Column, before: Column, after: Column, path: Column
) -> Column:
    before = F.lower(F.right(F.coalesce(before, F.lit("")), F.lit(_CONTEXT_CHARS)))
    after = F.lower(F.left(F.coalesce(after, F.lit("")), F.lit(_CONTEXT_CHARS)))
    path = F.lower(F.coalesce(path, F.lit("")))
    char_classes = F.translate(
        candidate,
        string.ascii_lowercase + string.ascii_uppercase + string.digits,
        "a" * 26 + "A" * 26 + "0" * 10,
    )

    def match_ratio(column: Column, pattern: str) -> Column:
        unmatched_length = F.length(F.regexp_replace(column, pattern, ""))
        return 1 - unmatched_length / F.greatest(F.length(candidate), F.lit(1))

    features = {
        "length": F.length(candidate),
        "class_transitions": 1 - match_ratio(char_classes, r"(.)(?=\1)"),
        "repeated_characters": match_ratio(candidate, r"(.)(?=\1)"),
        "digits": match_ratio(candidate, r"\d"),
        "symbols": match_ratio(candidate, r"[^A-Za-z0-9]"),
        "dictionary": match_ratio(
            F.lower(candidate), "|".join(sorted(DICTIONARY, key=len)[::-1])
        ),
        "issuer": candidate.rlike(f"^(?:{ISSUER_PREFIXES})"),
        "template": candidate.rlike(r"^\$?[{<].*[>}]$"),
        "alarming_path": path.rlike(SENSITIVE_PATHS),
        "calming_path": path.rlike(BENIGN_PATHS),
        "assigned": before.rlike(r"[=:>][ \t]*[\"']?\z"),
        "password_before": before.rlike(
            r"(?:passw(or)?d|pwd)(?: is)?\W*\z|://[\w.-]+:\z"
        ),
        "alarming_before": before.rlike(
            rf"(?:{SECRET_KEYWORDS})(?: is)?\W*\z|://[\w.-]+:\z"
        ),
        "calming_before": before.rlike(
            rf"(?<![a-z])(?:{BENIGN_KEYWORDS})(?: is)?\W*\z"
        ),
        "calming_after": after.rlike(rf"^[^\w\n]*(?:{BENIGN_KEYWORDS})\b"),
    }
    return F.array(*(value.cast("double") for value in features.values()))
