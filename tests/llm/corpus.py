"""Helpers for building small test corpora. All texts are synthetic."""

import random

from ebbwatch.llm.tables import LAYOUTS
from ebbwatch.runtime import create_small_dataframe
from tests.helpers import write_parquet

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Leading and trailing  ",
    "It's they'll 'S ''s I'M we've 12 3.5\n\n\nx \n y",
    "\u00c9cole e\u0301cole \u03a3\u039f\u03a3 \u0130stanbul stra\u00dfe \u0301mark",
    "\u65e5\u672c\u8a9e\u3000\u30c6\u30ad\u30b9\u30c8 \U0001f600\U0001f600",
    "a\u00a0b\u2003\u2003c\u0085d",
    "nul\x00byte \x1c\x1f controls \ufeff",
    "<|endoftext|> spelled out",
    "a" * 5000,
]


def words(count, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(count)
    ]


def make_text(count, seed):
    return " ".join(words(count, seed))


def documents(spark, rows):
    """Create a multi-partition DataFrame from (doc_id, text) rows."""
    return create_small_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3)


def write_table(corpus_dir, table_name, rows):
    """Write a corpus table as Parquet, padding omitted trailing columns with nulls."""
    num_columns = LAYOUTS[table_name].count(",") + 1
    padded_rows = [(*row, *[None] * (num_columns - len(row))) for row in rows]
    write_parquet(
        f"{corpus_dir}/{table_name}.parquet", padded_rows, LAYOUTS[table_name]
    )
    return str(corpus_dir)


def find_connected_components(edges):
    """Map each node in the edge list to the smallest node in its connected component."""
    components = {}
    for src, dst in edges:
        if dst not in components.setdefault(src, {src}):
            merged = components[src] | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
