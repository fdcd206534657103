"""Tests for secret scanning and fingerprinting, which use only built-in DataFrame functions."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridedesk.llm import fingerprints
from ridedesk.llm.fingerprints import build_lexicon, fingerprint, fingerprint_similarity
from ridedesk.llm.frames import DOCUMENT_KEY, document_key
from ridedesk.llm.secret_examples import generate_synthetic_findings
from ridedesk.llm.secrets import scan_secrets, train_secret_forest
from ridedesk.operators.frames import create_small_df
from tests.helpers import sum_plan_metric
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df, sorted_tuples


@pytest.fixture(scope="module")
def forest(spark):
    return train_secret_forest(generate_synthetic_findings(spark))


def generate_secret_lines(rng):
    """Return (prefix, secret, suffix) tuples, with an empty secret for negative cases. All values are fake."""

    def random_string(alphabet, length):
        return "".join(rng.choices(alphabet, k=length))

    alphanumeric = string.ascii_letters + string.digits
    hexadecimal = "0123456789abcdef"
    return [
        ('größer token = "', random_string(hexadecimal, 40), '" and more'),
        ("export API_KEY=", random_string(alphanumeric, 32), "\n"),
        (
            "it was ",
            "AKIA" + random_string(string.ascii_uppercase + "234567", 16),
            " all along",
        ),
        ("use ", "ghp_" + random_string(alphanumeric, 36), "."),
        ("mysql://root:", random_string(alphanumeric, 14), "@db.example/shop"),
        ('{"password": "', random_string(alphanumeric, 12), '"}'),
        (f"fixed in commit {random_string(hexadecimal, 40)}", "", "."),
        (f'sha256 = "{random_string(hexadecimal, 64)}"', "", ""),
        ('api_key = "your_api_key_here"', "", ""),
        ('token = "${DEPLOY_TOKEN}"', "", ""),
        ("see https://docs.example/guide/version2/getting-started", "", ""),
        (
            "an AbstractRequestHandlerFactory or Donaudampfschifffahrtsgesellschaft",
            "",
            "",
        ),
    ]


def test_redacts_secrets_and_preserves_lookalikes(spark, forest, capsys):
    rng = random.Random(0)
    lines = [line for _ in range(20) for line in generate_secret_lines(rng)]
    docs = make_documents_df(
        spark, [(n, "".join(line)) for n, line in enumerate(lines)]
    )
    scanned_df = scan_secrets(docs, forest)
    mismatches = []
    for row in scanned_df.collect():
        prefix, secret, suffix = lines[row.doc_id]
        redacted = prefix + "[SECRET]" * bool(secret) + suffix
        expected = [(len(prefix), len(secret))] * bool(secret), redacted
        if (
            [(span.start, span.length) for span in row.secrets],
            row.redacted_text,
        ) != expected:
            mismatches.append(row.text)
    assert len(mismatches) <= 0.01 * len(lines), mismatches
    scanned_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_credential_assignments_and_full_key_blocks_are_candidates(spark, forest):
    # All passwords and keys in this test are fake.
    body = "bWFkZSB1cCBmb3IgdGhlIHRlc3Q+/0aZ\n" * 2_000 + "bm90IGEga2V5"
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: DES-EDE3-CBC,0123456789ABCDEF\n"
    unterminated_key = f"-----BEGIN RSA PRIVATE KEY-----\n{headers}\n{body}"
    pgp_marker = "PGP PRIVATE KEY BLOCK-----"
    leaks = [
        ("DB_PASSWORD=", "correcthorsebatterystaple", "\nPORT=1"),
        ("password: ", "hunter2", ""),
        ("API_TOKEN      = ", "qzvhxkwmrplbnjdfgtcsyaeu", ""),
        ('{"password": "', "correct horse battery staple", '"}'),
        ("first\n", f"{unterminated_key}\n-----END RSA PRIVATE KEY-----", "\nlast"),
        (
            "",
            f"-----BEGIN {pgp_marker}\nVersion: 1.0\n\n{body}\n-----END {pgp_marker}",
            " last",
        ),
        ("", unterminated_key, "."),
    ]
    benign_texts = [
        "password = None",
        "auth: true",
        "the key is under the mat",
        "token = self.token",
    ]
    cases = [("".join(leak), f"{leak[0]}[SECRET]{leak[2]}", 1) for leak in leaks]
    cases += [(text, text, 1) for text in benign_texts]
    scanned_df = scan_secrets(
        make_documents_df(spark, [(0, case[0]) for case in cases]), forest
    )
    assert sorted_tuples(scanned_df, "redacted_text", "n_candidates") == sorted_tuples(
        case[1:] for case in cases
    )


def test_secret_scan_handles_edge_cases(spark, forest):
    # A fake token that appears twice in a row at the end of a long text.
    token = 'secret="9f86d081884c7d659a2feaa0c55ad015"'
    long_text = "x" * 300_000 + " -" * 100_000 + f" {token} {token}"
    rows = [*EDGE_CASE_DOCUMENTS, (1, long_text), (2, '="[SECRET]"')]
    docs = make_documents_df(spark, rows).withColumn("path", F.lit(None))
    result = scan_secrets(docs, forest, path="path").collect()
    assert sorted_tuples((row.doc_id, row.text) for row in result) == sorted_tuples(
        rows
    )
    for row in result:
        assert len(row.secrets) == 2 * (row.doc_id == 1)
        assert row.redacted_text == (
            row.text and row.text.replace(token, 'secret="[SECRET]"')
        )
    assert scan_secrets(make_documents_df(spark, []), forest).collect() == []


def test_forest_learns_from_paths_and_redacts_all_candidates_when_untrained(spark):
    # A fake value that is labelled as a secret for only one of the two paths.
    value = "k3J9xQ2mZ7pL0aB5cD8e"
    findings_df = create_small_df(
        spark,
        [
            (path, None, value, None, path == ".env")
            for path in (".env", "tests/a.py") * 50
        ],
        "path string, before string, candidate string, after string, is_secret boolean",
    )
    docs = findings_df.select("path", F.col("candidate").alias("text")).distinct()
    for training_df, expected_text in (
        (findings_df, value),
        (findings_df.limit(0), "[SECRET]"),
    ):
        scanned_df = scan_secrets(
            docs, train_secret_forest(training_df, trees=1), path="path"
        )
        redacted_by_path = dict(sorted_tuples(scanned_df, "path", "redacted_text"))
        assert redacted_by_path == {".env": "[SECRET]", "tests/a.py": expected_text}


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    words = [f"w{n}" for n in range(3_000)]
    weights = [1 / (n + 1) for n in range(len(words))]
    return [(n, " ".join(rng.choices(words, weights, k=200))) for n in range(150)]


def terms(text):
    return set(re.findall(r"[^\W_]+", (text or "").lower()))


@pytest.mark.parametrize("broadcast_limit", [fingerprints.MAX_BROADCAST_TERMS, 0])
def test_fingerprints_match_iff_lexicon_terms_match(
    spark, corpus, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(fingerprints, "MAX_BROADCAST_TERMS", broadcast_limit)
    reworded = [
        (n + 500, f"W0, typo{n} " + " ".join(t.split()[::-1])) for n, t in corpus[:20]
    ]
    rows = [*corpus, *reworded, *EDGE_CASE_DOCUMENTS, (8000, f"{corpus[0][1]} " * 500)]
    doc_freqs = Counter(term for _, text in rows for term in terms(text))
    expected_terms = {
        term
        for term, n in doc_freqs.items()
        if n > 1 and 1 <= math.log(len(rows) / n) <= 4
    }

    docs = make_documents_df(spark, rows)
    lexicon = build_lexicon(docs, min_idf=1, max_idf=4)
    result = fingerprint(docs, lexicon).collect()
    assert lexicon.count() == len(expected_terms) and len(result) == len(rows)
    pairs = {
        (frozenset(terms(r.text) & expected_terms) or r.text or "", r.fingerprint)
        for r in result
    }
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    by_id = {row.doc_id: row.fingerprint for row in result}
    assert all(by_id[n] == by_id[n - 500] for n, _ in reworded)


def test_fingerprints_stay_similar_when_lexicon_terms_are_edited(spark, corpus):
    truncated_rows = [(n + 500, " ".join(text.split()[:170])) for n, text in corpus]
    lexicon = build_lexicon(make_documents_df(spark, corpus))
    fingerprinted_df = fingerprint(
        make_documents_df(spark, corpus + truncated_rows), lexicon
    )
    by_id = dict(sorted_tuples(fingerprinted_df, "doc_id", "fingerprint"))
    triples = [(by_id[n], by_id[n + 500], by_id[n - 1]) for n, _ in corpus[1:]]
    anchor, *others = map(F.col, "abc")
    similarities_df = create_small_df(
        spark, triples, "a string, b string, c string"
    ).select([fingerprint_similarity(anchor, other) for other in (anchor, *others)])
    assert all(
        1 == identical >= edited > 0.2 > unrelated >= 0
        for identical, edited, unrelated in similarities_df.collect()
    )


@pytest.mark.parametrize(
    ("copies", "ending"), [(75, ""), (75, " own{}"), (1_350, " own{}")]
)
def test_near_duplicates_stay_similar_when_at_least_a_third_of_corpus(
    spark, corpus, copies, ending
):
    original_text = corpus[0][1]
    rows = corpus + [
        (1_000 + n, original_text + ending.format(n // 2)) for n in range(copies)
    ]
    edited_text = " ".join(original_text.split()[:170] + corpus[1][1].split()[:10])
    lexicon = build_lexicon(make_documents_df(spark, rows))
    texts = [original_text, rows[-1][1], edited_text, corpus[2][1]]
    fingerprinted_df = fingerprint(
        make_documents_df(spark, list(enumerate(texts))), lexicon
    )
    anchor, *others = (
        F.lit(value)
        for _, value in sorted_tuples(fingerprinted_df, "doc_id", "fingerprint")
    )
    duplicate, edited, unrelated = (
        spark.range(1)
        .select([fingerprint_similarity(anchor, other) for other in others])
        .first()
    )
    assert duplicate > 0.9 and edited > 0.2 > unrelated


def test_exact_duplicates_do_not_change_lexicon(spark, corpus):
    duplicates = [(1_000 + n, corpus[0][1]) for n in range(75)]
    baseline_df, duplicated_df = (
        build_lexicon(make_documents_df(spark, rows))
        for rows in (corpus, corpus + duplicates)
    )
    assert sorted_tuples(baseline_df, "term", "idf") == sorted_tuples(
        duplicated_df, "term", "idf"
    )


def test_lexicon_distinguishes_texts_with_same_terms_and_excludes_empty_term(spark):
    variants = [
        "One text",
        "one text",
        "one, text!",
        "one text one",
        "one text",
        "...",
        "?",
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(variants)]
    distinct_texts = {text for _, text in rows}
    doc_freqs = Counter(term for text in distinct_texts for term in terms(text))
    expected = sorted(
        math.log(len(distinct_texts) / n) for n in doc_freqs.values() if n > 1
    )
    lexicon = build_lexicon(make_documents_df(spark, rows))
    assert sorted(row.idf for row in lexicon.collect()) == pytest.approx(expected)


def test_build_lexicon_does_not_shuffle_full_texts(spark, corpus, written):
    rows = [(n, f"{text} " * 20) for n, text in corpus]
    build_lexicon(make_documents_df(spark, rows).checkpoint())
    shuffle_bytes = sum(sum_plan_metric(df, "Exchange", "dataSize") for df in written)
    assert 0 < shuffle_bytes < sum(len(text) for _, text in rows) / 4


def test_signatures_join_to_documents_without_extra_shuffle(spark, corpus, written):
    docs = make_documents_df(spark, corpus).checkpoint()
    lexicon = build_lexicon(docs)
    written.clear()
    dfs = [fingerprint(docs, lexicon), *written]
    # Expect two shuffle records per document: one for its row and one for its terms.
    shuffle_records = sum(
        sum_plan_metric(df, "Exchange", "shuffleRecordsWritten") for df in dfs
    )
    assert shuffle_records == 2 * len(corpus)
    keyed_df = fingerprint(docs, lexicon, keep_key=True).select(
        *DOCUMENT_KEY, "fingerprint"
    )
    assert sum_plan_metric(
        keyed_df.distinct(), "Exchange", "shuffleRecordsWritten"
    ) == 2 * len(corpus)


def test_document_key_overwrites_input_columns_only_with_keep_key(spark):
    docs = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    lexicon = build_lexicon(docs)
    unkeyed_df, keyed_df = (
        fingerprint(docs, lexicon, keep_key=keep_key) for keep_key in (False, True)
    )
    assert Counter(unkeyed_df.drop("fingerprint").collect()) == Counter(docs.collect())
    assert Counter(keyed_df.collect()) == Counter(
        unkeyed_df.withColumns(document_key()).collect()
    )


def test_fingerprint_handles_empty_input(spark):
    docs = make_documents_df(spark, [])
    assert fingerprint(docs, build_lexicon(docs)).collect() == []
