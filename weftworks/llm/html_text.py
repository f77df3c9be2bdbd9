"""Main text extraction from HTML using shallow text features (Kohlschutter et al., WSDM 2010).

Each page is flattened into text blocks. A decision tree classifies each block using the word count
and link density of the block and its two neighbours, plus a few markup features. Only parsing runs
in Python; features, prediction and text assembly are Spark expressions, and nothing is shuffled.
"""

from collections.abc import Iterator
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from weftworks.llm import arrays
from weftworks.llm.decision_tree import Split, predict_with_tree, fit_tree
from weftworks.llm.html_blocks import Block, flatten

MAX_TRAINING_BLOCKS = 50_000

# The tree splits on these first, to learn separate rules for pages with and without such markup.
_MARKUP_FEATURES = ("in_furniture", "page_has_article", "in_article")
_BLOCK_SEPARATOR = "\n\n"
_CONTENT_MARKER = "\N{PILCROW SIGN}"
_TEXT_DELIMITER = "<!--text-->"
_FIELD_TYPES = {
    str: pa.string(),
    int: pa.int32(),
    float: pa.float64(),
    bool: pa.bool_(),
}
_BLOCKS_TYPE = pa.list_(
    pa.struct(
        {
            name: _FIELD_TYPES[python_type]
            for name, python_type in Block.__annotations__.items()
        }
    )
)


def generate_labelled_pages(spark: SparkSession) -> DataFrame:
    """Generate ``html`` and expected ``text`` for each combination of synthetic article and layout."""
    annotated_html = (
        files(__package__).joinpath("labelled_pages.html").read_text(encoding="utf-8")
    )
    templates = [
        page.split(_TEXT_DELIMITER)
        for page in annotated_html.split("<!DOCTYPE html>")[1:]
    ]
    articles = [parts[1] for parts in templates if len(parts) > 1]
    pages = sorted(
        {article.join(parts[::2]) for parts in templates for article in articles}
    )
    texts = (
        _BLOCK_SEPARATOR.join(
            block.text for block in flatten(page) if _CONTENT_MARKER in block.text
        )
        for page in pages
    )
    columns = {"html": pages, "text": texts}
    clean_columns = {
        k: [value.replace(_CONTENT_MARKER, "") for value in v]
        for k, v in columns.items()
    }
    return spark.createDataFrame(pa.table(clean_columns)).coalesce(1)


def train_block_tree(
    labelled_pages: DataFrame, max_depth: int = 8, min_samples_leaf: int = 8
) -> Split | bool:
    """Train the block classifier on a small DataFrame of ``html`` and its expected ``text``."""
    blocks = _with_blocks(labelled_pages.select("text", "html")).select(
        "*", F.posexplode("blocks").alias("index", "block")
    )
    expected_blocks = F.split(F.coalesce("text", F.lit("")), _BLOCK_SEPARATOR)
    features = _build_features(F.col("block"), F.col("index"))
    examples = blocks.select(
        F.array_contains(expected_blocks, F.col("block.text")).alias("is_content"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    train_pdf = examples.limit(MAX_TRAINING_BLOCKS + 1).toArrow().to_pandas()
    if len(train_pdf) > MAX_TRAINING_BLOCKS:
        raise ValueError(
            f"The labelled pages have more than {MAX_TRAINING_BLOCKS} blocks."
        )
    return fit_tree(
        train_pdf,
        train_pdf.pop("is_content").to_numpy(),
        max_depth,
        min_samples_leaf,
        _MARKUP_FEATURES,
    )


def extract_main_text(pages: DataFrame, tree: Split | bool | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's ``html``.

    Content blocks are joined in document order, separated by blank lines. A null page, or one with
    no article, yields an empty string. IDs and URLs pass through unchanged, even if null or
    duplicated. The default tree is trained on :func:`generate_labelled_pages`.
    """
    if tree is None:
        tree = train_block_tree(generate_labelled_pages(pages.sparkSession))
    content = F.filter(
        "blocks",
        lambda block, index: predict_with_tree(tree, _build_features(block, index)),
    )
    return _with_blocks(pages.select("page_id", "url", "html")).select(
        "page_id", "url", F.array_join(content["text"], _BLOCK_SEPARATOR).alias("text")
    )


def _build_features(block: Column, index: Column) -> dict[str, Column]:
    flag_names = ("in_furniture", "in_article", "is_heading", "in_main_container")
    features = {name: block[name] for name in flag_names}
    features["page_has_article"] = F.col("has_article")
    previous_block = F.get("blocks", index - 1)
    next_block = F.get("blocks", index + 1)
    for prefix, source_block in (
        ("", block),
        ("previous_", previous_block),
        ("next_", next_block),
    ):
        for name in ("link_density", "words"):
            features[prefix + name] = F.coalesce(source_block[name], F.lit(0))
    return {name: feature.cast("double") for name, feature in features.items()}


def _with_blocks(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with its parsed ``blocks`` and flag pages with content in article markup."""
    pages = pages.withColumn("html", F.col("html").cast("string"))
    schema = StructType(list(pages.drop("html").schema)).add(
        "blocks", from_arrow_type(_BLOCKS_TYPE)
    )
    has_article = F.exists(
        "blocks", lambda block: block["in_article"] & ~block["in_furniture"]
    )
    return pages.mapInArrow(_flatten_batches, schema).withColumn(
        "has_article", has_article
    )


def _flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slices(batches, "html"):
        blocks = [flatten(html or "") for html in batch["html"].to_pylist()]
        yield batch.drop_columns("html").append_column(
            "blocks", pa.array(blocks, _BLOCKS_TYPE)
        )
