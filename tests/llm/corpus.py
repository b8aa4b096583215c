"""Small synthetic corpora for the tests."""

import os
import re
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words):
    """Generate text from random syllables, with word frequencies skewed as in natural language."""
    rng = Random(seed)
    syllables = "ka lo mi ten ra shu vé or ni pa zu el ing tho bre ça".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 3, 3, 4])))
        for _ in range(n_words)
    )


def edge_case_documents(first_id=9000):
    """Return rows covering nulls, blanks, rare characters, a very long text, duplicates and an ID with two texts."""
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "one",
        "\U0001f600 a\u00a0b \u2028 İẞ\x00 e\u0301",
        generate_text("long", 60_000),
    ]
    rows = [(first_id + i, text) for i, text in enumerate(texts)]
    duplicate_row = (first_id + 10, generate_text("twice", 40))
    conflicting_text = generate_text("other", 40)
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (duplicate_row[0], conflicting_text),
        (None, generate_text("no id", 40)),
        (None, None),
    ]


def table(spark, rows, schema=DOCUMENTS, clashing=(), partitions=3):
    """Create a DataFrame, padding short rows with nulls.

    ``clashing`` lists extra columns, filled with the literal "kept", for testing column name collisions.
    """
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    for name in clashing:
        arrow_table = arrow_table.append_column(
            name, pa.array(["kept"] * len(rows), pa.string())
        )
    return spark.createDataFrame(arrow_table).repartition(partitions)


def sample_dir(name="sf0.001"):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def sample_rows(name, *columns, scale="sf0.001"):
    return list(
        zip(
            *pq.read_table(f"{sample_dir(scale)}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
