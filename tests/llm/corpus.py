"""Helpers for building small test tables. All text in these tests is synthetic."""

import os
import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tasktally.llm.tokenizing import DEFAULT_TOKENIZER

# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """node size count digest leads row leaks spans words start group lot tie task ids set
    grade severity features name space vector host path match verdict rule lines blocks edges band
    scale license word length component_id n_links _salt""".split()


def table(spark, rows, **types) -> DataFrame:
    columns = zip(*rows) if rows else [[]] * len(types)
    arrays = [pa.array(values, dtype) for values, dtype in zip(columns, types.values())]
    return spark.createDataFrame(pa.table(arrays, list(types)))


def documents(spark, rows) -> DataFrame:
    return table(spark, list(rows), doc_id=pa.int64(), text=pa.string())


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def random_words(seed, num_words, vocabulary=5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connected_components(num_nodes, edges) -> list[set[int]]:
    """Return each node's connected component as a set of node indices."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def tokenizer_path(name=DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, eos_id, name=DEFAULT_TOKENIZER) -> list[list[int]]:
    encodings = Tokenizer.from_file(tokenizer_path(name)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]
