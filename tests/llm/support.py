"""Small synthetic corpora and reference implementations for testing the LLM operators."""

import random
import string
from collections import defaultdict

import duckdb
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caskline.llm.encoding import resolve_tokenizer_path
from caskline.llm.queries import TOKENIZER_FILE
from caskline.session import materialize
from tests.support import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "word",
    "It's we'll they'RE 'tis ''ve x'l",
    "a  b   c\t\td \n e\r\nf  ",
    "naïve café\u00a0 \u2003x \u3000 日本語のテキスト 👩‍👩‍👧 ١٢٣",
    "before<|endoftext|>after  <|endoftext|> <|endoftext| <<|endoftext|><|endoftext|>",
    "\x00\x1c \x1f\x85 \x7f",
    "a" * 3001,
    "-" * 1000 + " " * 700 + "1234567890" * 90,
]


def generate_text(seed, num_words):
    """Generate a text of random words, each two to eight letters long."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def replace_words(text, *positions, word="changed"):
    return " ".join(
        word if pos in positions else original
        for pos, original in enumerate(text.split(" "))
    )


def table(spark, rows, schema):
    return materialize(spark.createDataFrame(rows, schema).coalesce(3))


def documents(spark, texts):
    """Create a documents DataFrame from ``(doc_id, text)`` tuples or plain texts, whose ID is their index."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df, *names):
    return df.withColumns(
        {name: F.lit(f"own {name}") for name in (*names, "carried_0", "a.b")}
    )


def load_reference_tokenizer(name=TOKENIZER_FILE):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def get_reference_token_ids(texts, name=TOKENIZER_FILE):
    return [
        encoding.ids
        for encoding in load_reference_tokenizer(name).encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def compute_reference_components(nodes, edges):
    neighbours, labels = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = start
                stack += neighbours[node]
    return labels


def assert_matches_sql(df, data_dir, table_name, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
        )
        result = connection.execute(sql)
        assert df.columns == [column[0] for column in result.description]
        assert_same_rows(df.collect(), result.fetchall())
