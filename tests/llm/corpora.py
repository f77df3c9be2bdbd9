"""Small test corpora. All texts are synthetic."""

import io
import random
import re
from contextlib import redirect_stdout

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "  spaces   around and\tbetween\n\nlines ",
    "Ünïcode ÀÉÎ straße İstanbul ΟΔΟΣ Привет, МИР! 你好世界 😀👍🏽 𠀀",
    "no break space\u0085next\x1cfile\x00nul",
    "é J̌ ́alone ﬁ ①",
    "It's 12345, isn't it?! We'LL see... 'tis (x+y)=3.14;",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|> <|endoftext|>. <s> </s> <unk> <0x41>",
    "x" * 3000,
]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "score spans keeper copy unwanted digest document fingerprint key row ids threshold "
    "positions is_target chunk rejected item_id toxic bitmap bits number calibration Spans_ a.b"
).split()


def create_documents_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` tuples."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def count_text_shuffles(df: DataFrame) -> int:
    """Count the shuffles in the physical plan that include the ``text`` column."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return len(re.findall(r"\) Exchange\nInput .*\btext#", plan.getvalue()))


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random text with word frequencies skewed towards the start of the vocabulary."""
    rng = random.Random(seed)
    return " ".join(
        make_word(int(vocabulary * rng.random() ** 2)) for _ in range(num_words)
    )


def make_word(word_id: int) -> str:
    syllables = "ka lo mi ter an su rep do vil ne".split()
    return "".join(syllables[int(digit)] for digit in str(word_id))


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering edge-case texts, a very long text, duplicate rows and IDs, and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(1, 60_000)]))
    duplicates = [
        (50, generate_text(2, 40)),
        (50, generate_text(2, 40)),
        (51, generate_text(3, 40)),
        (51, generate_text(4, 40)),
    ]
    return [
        *rows,
        *duplicates,
        (None, generate_text(5, 40)),
        (None, None),
        (-7, generate_text(6, 20)),
    ]
