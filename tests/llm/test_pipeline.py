import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import INSULTS, make_labelled_rows
from weftworks.llm.inputs import PIECE_VOCABULARY, vocabulary_path

PASSAGE = generate_text(1, 60)
ITEM = generate_text(2, 30)
CLEAN_ROWS = [
    (1, f"{PASSAGE}\n{generate_text(3, 300)}"),
    (2, None),
    (None, generate_text(4, 50)),
    (3, generate_text(5, 9000)),
]
TRIMMED_ROW = (4, f"{generate_text(6, 200)}\n{PASSAGE} Last words.")
DROPPED_ROWS = [
    (5, f"{generate_text(7, 30)} {INSULTS}"),
    (6, CLEAN_ROWS[0][1].upper()),
    CLEAN_ROWS[0],
    (7, ""),
    (8, ITEM),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        *CLEAN_ROWS,
        TRIMMED_ROW,
        *DROPPED_ROWS,
        *(row[:2] for row in make_labelled_rows()),
    ]
    columns = {
        "lang": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("bigint"),
    }
    labels = [(doc_id, toxic) for doc_id, _, toxic in make_labelled_rows()]
    tables = {
        "documents": with_conflicting_columns(
            create_documents_df(spark, rows).withColumns(columns)
        ),
        "labels": spark.createDataFrame(labels, "doc_id bigint, toxic int"),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
        df.limit(0).write.parquet(f"{corpus_dir}/empty/{name}.parquet")
    return str(corpus_dir)


def test_pipeline_applies_all_stages_and_preserves_schema_until_encoding(
    spark, data_dir, tmp_path
):
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes = documents.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert documents.dtypes == input_dtypes
        assert documents.where("n_chars <> length(text)").isEmpty()
        stage(spark, documents, data_dir).write.parquet(f"{tmp_path}/{name}")
        documents = spark.read.parquet(f"{tmp_path}/{name}")

    reference = SentencePieceProcessor(model_file=vocabulary_path(PIECE_VOCABULARY))
    expected = [*CLEAN_ROWS, (4, f"{generate_text(6, 200)}\nLast words.")]
    expected += [row[:2] for row in make_labelled_rows() if not row[2]]
    assert_same_rows(
        [
            (row.doc_id, reference.decode(row.ids), row.round_trips)
            for row in documents.collect()
        ],
        [(doc_id, text or "", True) for doc_id, text in expected],
    )


def test_empty_input_returns_no_rows(spark, data_dir):
    assert corpus_pipeline.run(spark, f"{data_dir}/empty").isEmpty()
