"""Extract the main text of web pages by classifying text blocks with a decision tree.

The features are the word count and link density of each block and its two neighbours
(Kohlschuetter et al., "Boilerplate detection using shallow text features", 2010). These cannot
distinguish user comments from article text, so the tree also uses a hint from the enclosing markup.

Only HTML parsing runs in Python. Neighbour features, classification and text assembly are per-row
column expressions, so no shuffle is needed.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cardledger.llm import labelled_pages
from cardledger.llm.columns import valid_text
from cardledger.llm.decision_tree import Tree, fit_tree, predict_tree
from cardledger.llm.html_blocks import flatten
from cardledger.llm.runtime import add_columns, unpack_struct

MAX_TRAINING_BLOCKS = 100_000

_NEIGHBOURS = {"previous": -1, "next": 1}
_SHALLOW_FEATURES = ("link_density", "words")
FEATURES = (
    "markup_hint",
    *_SHALLOW_FEATURES,
    *(f"{side}_{name}" for side in _NEIGHBOURS for name in _SHALLOW_FEATURES),
    "is_heading",
)
_BLOCKS_TYPE = (
    "array<struct<text: string, words: int, link_density: double, is_heading: int,"
    " markup_hint: int>>"
)


def extract_text_blocks(
    pages: DataFrame, html_col: str = "html", keep: Sequence[Column | str] = ("*",)
) -> DataFrame:
    """Return the ``keep`` columns plus a ``blocks`` array with ``text`` and ``FEATURES`` fields."""
    arrow_type = to_arrow_type(DataType.fromDDL(_BLOCKS_TYPE))

    def flatten_slice(html: pa.Array) -> list[pa.Array]:
        return [pa.array([flatten(page) for page in html.to_pylist()], arrow_type)]

    def add_neighbour_features(block: Column, index: Column) -> Column:
        for side, offset in _NEIGHBOURS.items():
            for name in _SHALLOW_FEATURES:
                value = F.zeroifnull(F.get("blocks", index + offset)[name])
                block = block.withField(f"{side}_{name}", value)
        return block

    parsed = add_columns(
        pages, valid_text(html_col), flatten_slice, f"blocks {_BLOCKS_TYPE}", keep
    )
    return parsed.withColumn("blocks", F.transform("blocks", add_neighbour_features))


def load_builtin_labels(spark: SparkSession) -> DataFrame:
    """Load the blocks of ``labelled_pages`` with their ``FEATURES`` and ``is_main`` label."""
    pages = spark.createDataFrame(pa.table({"html": labelled_pages.PAGES})).coalesce(1)
    blocks = extract_text_blocks(pages).select(F.inline("blocks"))
    return blocks.withColumn(
        "is_main", F.col("text").startswith(labelled_pages.MAIN_TEXT_MARKER)
    )


def train_block_classifier(
    labelled: DataFrame,
    max_depth: int = 8,
    min_leaf: int = 2,
    limit: int = MAX_TRAINING_BLOCKS,
) -> Tree:
    """Fit a tree to at most ``limit`` blocks with ``FEATURES`` and ``is_main``, sampled by hash.

    Rows containing nulls are dropped. If no rows remain, the tree rejects every block.
    """
    examples = labelled.select(
        *FEATURES, "is_main", F.xxhash64("*").alias("lot")
    ).dropna()
    sample = examples.orderBy("lot").limit(limit).toArrow()
    features = {name: sample[name].to_numpy() for name in FEATURES}
    return fit_tree(features, sample["is_main"].to_numpy(), max_depth, min_leaf)


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    keep: Sequence[Column | str] = ("*",),
    tree: Tree | None = None,
) -> DataFrame:
    """Return the ``keep`` columns plus each page's main ``text``.

    Blocks classified as main content are joined with newlines in document order, replacing any
    existing ``text`` column. If ``tree`` is omitted, one is trained on ``load_builtin_labels``.
    Null and empty pages produce an empty string, duplicate rows are preserved, and empty input
    returns no rows.
    """
    if tree is None:
        tree = train_block_classifier(load_builtin_labels(pages.sparkSession))
    parsed = extract_text_blocks(pages, html_col, [F.struct(*keep).alias("page")])
    main_blocks = F.filter("blocks", lambda block: predict_tree(tree, block))
    return unpack_struct(
        parsed.withColumn("text", F.array_join(main_blocks["text"], "\n")),
        "page",
        ["text"],
    )
