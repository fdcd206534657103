"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedesk.operators.frames import create_small_df

Document = tuple[int | None, str | None]

# Column names that operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "rank",
    "row_hash",
    "start",
    "spans",
    "score",
    "label",
    "term",
    "ids",
    "odd.name",
)

EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "one"),
    (9005, "Ünï cödé 日本語 🙂 nul\0byte"),
    (9006, "the same row twice, word for word and with the same id"),
    (9006, "the same row twice, word for word and with the same id"),
    (9007, "one id for two texts"),
    (9007, "another text with that id"),
    (None, "a row without an id"),
    (None, None),
]

# Common words by language code.
WORDS = {
    "en": "the and of to in is was with that it for on they this have from which would there their "
    "people water through should little because thought house world night",
    "de": "der die das und ist nicht mit ein auf für sich auch werden zwischen über schon wasser "
    "leute vielleicht zeit haus welt nacht können",
    "nl": "de het een en van niet met zijn voor ook maar worden tussen over altijd water mensen "
    "misschien tijd huis wereld nacht kunnen",
    "es": "el la los y de que en un por con para también entre sobre siempre agua gente quizás "
    "tiempo casa mundo noche pueden",
    "pt": "o a os e de que em um por com não também entre sobre sempre água pessoas talvez tempo "
    "casa mundo noite podem são",
    "el": "και το να της είναι με για δεν από νερό άνθρωποι ίσως χρόνος σπίτι κόσμος νύχτα",
}


def generate_prose(rng: random.Random, lang: str, num_words: int) -> str:
    """Generate sentences of random words in the given language."""
    words = rng.choices(WORDS[lang].split(), k=num_words)
    sentences = (" ".join(words[start : start + 9]) for start in range(0, num_words, 9))
    return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_documents_df(
    spark: SparkSession, rows: Sequence[Document], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with extra columns that expose column name collisions."""
    docs = create_small_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )
    return docs.select("*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES))


def generate_overlapping_documents(
    seed: int, num_docs: int, vocab_size: int, num_words: int
) -> list[Document]:
    """Generate documents from random words, spans copied from other documents, and a shared passage."""
    rng = random.Random(seed)

    def generate_words(length: int) -> list[str]:
        word_ids = (rng.randrange(vocab_size) for _ in range(length))
        return [f"w{n}" + "é" * (n % 3) + "longish" * (n % 5 == 0) for n in word_ids]

    shared_passage = generate_words(num_words // 2)
    texts = [generate_words(num_words)]
    while len(texts) < num_docs:
        source = rng.choice(texts)
        start = rng.randrange(len(source) + 1)
        copied_span = source[start : start + rng.randrange(num_words)]
        parts = [generate_words(rng.randrange(num_words)), copied_span, shared_passage]
        texts.append(
            [word for part in rng.choices(parts, k=rng.randint(1, 3)) for word in part]
        )
    doc_ids = rng.sample(range(-5, 5 * num_docs), num_docs)
    joined_texts = (
        "".join(word + rng.choice("      \n\t") for word in text) for text in texts
    )
    return list(zip(doc_ids, joined_texts))


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, computed by merging sets."""
    components = {i: {i} for i in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {i: min(members) for i, members in components.items()}


def sorted_tuples(rows: DataFrame | Iterable[tuple], *columns: str) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    rows = rows.select(*columns).collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=repr)
