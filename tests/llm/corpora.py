"""Small test corpora. All texts, credentials and personal data are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from lanewise.llm.tables import SCHEMAS

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key size found words lines block salt place label features fold ids digest secrets findings".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, word_count, vocab_size=5000):
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "ghijklmnop")
    return " ".join(
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(word_count)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two   words ",
    "ONE",
    "Ärger İstanbul ΟΔΟΣ ß \U0001f600 中文 \ufeff\u00a0 no\u2003break \x00 \x85 end",
    "a▁b ▁ ▁▁c Á x <s> <|endoftext|>\n <|endoftext|> it's  'll \r\n",
    "same " * 300,
    "x" * 70_000,
    generate_text(0, 30_000),
]

# Edge-case texts, followed by a null id, a duplicate row, and an id with two different texts.
EDGE_CASE_ROWS = [
    *(
        (n, text, None if n % 3 else "en", None if n % 2 else "a")
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ),
    (None, generate_text(1, 80), "en", "a"),
    (50, generate_text(2, 80), "en", "b"),
    (50, generate_text(2, 80), "en", "b"),
    (51, generate_text(3, 80), "en", "b"),
    (51, generate_text(4, 80), "en", "b"),
]


def create_documents_df(spark, rows, clashing=True):
    """Build a documents DataFrame from (doc_id, text[, lang[, source]]) rows; `clashing` adds CONFLICTING_COLUMNS."""
    full_rows = [
        (*row, *("en", "a")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    df = spark.createDataFrame(
        pa.table(list(zip(*full_rows)) or [[]] * 5, columns), SCHEMAS["documents"]
    ).repartition(3)
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS if clashing)
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["labels"])


def read_input_rows(data_dir, name="documents"):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
