"""Synthetic test documents and helpers for loading them into Spark."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Één  twee\tdrie\n",
    "日本語のテキスト 😀",
    "a\x00b c\x0bd\x1ce f",
    "x" * 70_000,
]

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text):
    return (text or "").translate(_LOWER_ASCII)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def runs(words, size):
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def random_words(rng: random.Random, count, alphabet="abcdefghijklmnoé"):
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 11))) for _ in range(count)]


def apply_random_edits(rng: random.Random, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 2)] = random_words(rng, rng.randint(0, 2))
    return words


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) pairs."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df):
    return bool(re.search("Python|Pandas|Arrow", physical_plan(df)))
