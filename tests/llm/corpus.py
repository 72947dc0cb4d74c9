"""Synthetic text, insults and tables for tests, plus a brute-force reference for graph results."""

import random

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "en": ["th", "ing", "wh", "ly", "ea", "sh", "and", "ow"],
    "de": ["sch", "ung", "ü", "keit", "pf", "zu", "ach", "ei"],
    "fr": ["eau", "é", "oi", "ç", "eux", "que", "ai", "è"],
    "ru": ["ст", "но", "ж", "ия", "ко", "ы", "пр", "ть"],
}
INSULTS = ["numbskull", "dimwit", "blockhead", "nitwit"]
DOCUMENT_SCHEMA = "doc_id bigint, text string"
BLANK_TEXTS = [None, "", " \n\t "]


def words(rng, count, lang="en"):
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def prose(rng, count, lang="en"):
    return " ".join(words(rng, count, lang))


def add_insults(rng, text):
    return f"{rng.choice(INSULTS)} {text} {rng.choice(INSULTS).upper()}!"


def junk(rng, count):
    return " ".join(f"{word.upper()}$$$" for word in words(rng, count))


def apply_random_edits(rng, text, n_edits):
    """Return the text with random word substitutions, insertions and deletions."""
    tokens = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randint(0, 1)] = words(
            rng, rng.randint(len(tokens) == 1, 1)
        )
    return " ".join(tokens)


def make_long_text(lang="en"):
    """Generate a text several times larger than the amount a task processes at once."""
    return prose(random.Random(99), 700_000, lang)


def make_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark, schema, rows, extra_columns=()):
    """Create a DataFrame from the rows, filling each extra column with its own name."""
    rows = make_arrow_table(schema, rows)
    for name in extra_columns:
        rows = rows.append_column(name, pa.repeat(name, len(rows)))
    return spark.createDataFrame(rows)


def brute_force_degrees_and_components(ids, is_linked):
    """Return each row's degree and its connected component's minimum ID by testing all pairs. Null IDs have no edges."""
    nodes = range(len(ids))
    neighbors = [
        [
            b
            for b in nodes
            if a != b and None not in (ids[a], ids[b]) and is_linked(a, b)
        ]
        for a in nodes
    ]
    labels, previous_labels = list(ids), None
    while labels != previous_labels:
        previous_labels, labels = labels, [
            min(labels[node] for node in (a, *neighbors[a])) for a in nodes
        ]
    return list(zip(map(len, neighbors), labels))
