"""Builders for small synthetic test corpora."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = [consonant + vowel for consonant in "bdgklmnprstv" for vowel in "aeiou"]
# Edge-case inputs; the last one exceeds the size of a batch slice.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "123 ... !!!",
    "😀 é \x00 İ",
    "x" * 5000,
    "lo mi ta. " * 250_000,
]


def words(num_words, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words, seed):
    """Generate `num_words` random words in sentences of varying length."""
    rng = random.Random(seed)
    return " ".join(
        word + rng.choice([""] * 12 + [",", ".", ".\n"])
        for word in words(num_words, seed)
    )


def table(spark, rows, schema=DOCUMENT_SCHEMA):
    column_names = [column.split()[0] for column in schema.split(", ")]
    if not rows:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(
        pa.table(dict(zip(column_names, zip(*rows)))), schema
    ).coalesce(3)


def documents(spark, texts):
    """Create a DataFrame of documents from `texts`, with IDs starting at 0."""
    return table(spark, list(enumerate(texts)))


def with_conflicting_columns(df, *column_names):
    """Add string columns that collide with an operator's own column names, plus one whose name needs quoting."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*column_names, "odd.name"))
    )
