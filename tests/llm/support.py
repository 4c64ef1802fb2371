"""Small test inputs and brute-force reference helpers. All texts are synthetic."""

import random

import duckdb
import pyarrow.parquet as pq

SYLLABLES = {
    "en": "the and ing tion er ed ou wh sh ly",
    "de": "der und sch ung ein keit ü ß ach zu",
    "fr": "le que eau ment é è oi ç elle aux",
}


def generate_text(seed, num_words, language="en"):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark, texts):
    """Create a documents DataFrame from texts (numbered from 0) or ``(doc_id, text)`` tuples."""
    rows = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string")


def stored(source_dir, table_name):
    return pq.read_table(f"{source_dir}/{table_name}.parquet").to_pylist()


def query_duckdb(source_dir, table_name, query):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{source_dir}/{table_name}.parquet").create_view(table_name)
        return conn.sql(query).fetchall()


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted([find_root(a), find_root(b)])
        parent[high] = low
    return {node: find_root(node) for node in parent}
