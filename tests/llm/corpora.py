"""Small test corpora. All texts, addresses and credentials in them are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = ["an", "ble", "ção", "er", "in", "ñu", "or", "re", "st", "the", "tion", "ü"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ÉCOLE Two\x0bwords\x0c",
    "no\u00a0break\x1cor\x85split here",
    "😀 𝔘 nul\x00byte \ufeff▁mark <s>",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key place score count size token spans passes origin epoch epochs cut fingerprint "
    "component group shard slot label doc training host path rule verdict id vector token_ids"
).split()

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "conversations": dict(
        conv_id=pa.int64(), turn=pa.int64(), role=pa.string(), text=pa.string()
    ),
    "pages": {"page_id": pa.int64(), "url": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}


def split_words(text):
    return WORD_PATTERN.findall(text or "")


def prose(seed, words=80):
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, words, 9)
    )


def junk(seed):
    """Generate low-quality text: a repeated word, all caps or a navigation menu."""
    words = split_words(prose(seed))
    return [" ".join(words[:1] * 70), "!! ".join(words).upper(), " | ".join(words)][
        seed % 3
    ]


def document(doc_id, text, source="web"):
    return (doc_id, text, "en", source, None if text is None else len(text))


def write_tables(output_dir, **tables):
    """Write each table from tuples as three Parquet files, appending CONFLICTING_COLUMNS."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            table = pa.Table.from_pylist(rows[part::3], pa.schema(columns))
            for column in CONFLICTING_COLUMNS:
                table = table.append_column(
                    column, pa.array(["x"] * len(table), pa.string())
                )
            pq.write_table(table, output_dir / f"{name}.parquet" / f"{part}.parquet")
    return str(output_dir)


def read_documents(spark, output_dir, documents):
    return spark.read.parquet(
        f"{write_tables(output_dir, documents=documents)}/documents.parquet"
    )


def has_python_udf(df):
    """Return whether the DataFrame's physical plan sends rows to Python."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow|RDD", plan))
