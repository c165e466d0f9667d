"""Extract the main text of web pages by classifying flat text blocks (after Kohlschuetter et al., 2010).

A block's features are its word count and link density, those of its two neighbours, and the page region it belongs to.
MLlib fits a decision tree to a small labelled table. The tree is then applied as a column expression to each page's
array of blocks, so pages are neither exploded nor shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitprint.errors import TrainingError
from visitprint.llm.columns import input_row_struct, let, text_or_empty
from visitprint.llm.html_blocks import BLOCKS_TYPE, split_blocks
from visitprint.llm.tasks import map_text_rows
from visitprint.operators.workspace import checkpoint

BLOCK_FEATURES = (
    "words",
    "link_density",
    "heading",
    "in_main",
    "in_furniture",
    "in_form",
    "in_core",
    "in_named",
)
NEIGHBOUR_FEATURES = {
    f"{side}_{name}": (offset, name)
    for side, offset in (("previous", -1), ("next", 1))
    for name in ("words", "link_density")
}
FEATURES = (*BLOCK_FEATURES, *NEIGHBOUR_FEATURES, "page_marks_main")
# Word counts and link densities only, without structural features from the markup.
SHALLOW_FEATURES = ("words", "link_density", *NEIGHBOUR_FEATURES)
MAX_TRAINING_PAGES = 5_000


@dataclass(frozen=True)
class Split:
    """An internal decision tree node. Leaves are boolean predictions, where True means main text."""

    feature: str
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


def train_block_tree(
    labelled_pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_depth: int = 8,
    features: Sequence[str] = FEATURES,
) -> Split | bool:
    """Fit a decision tree to pages with `html` and `main_blocks`, the texts of the blocks that belong to the article.

    Larger tables are sampled down to the `max_pages` rows with the lowest hash, which keeps training deterministic.
    """
    sample = (
        labelled_pages.select("html", "main_blocks")
        .orderBy(F.xxhash64("html", "main_blocks"))
        .limit(max_pages)
    )

    def build_example(block: Column, values: Mapping[str, Column]) -> Column:
        label = F.coalesce(F.array_contains("main_blocks", block["text"]), F.lit(False))
        return F.struct(
            F.array(*map(values.get, features)).alias("values"),
            label.cast("double").alias("label"),
        )

    blocks = sample.withColumn("blocks", _parse_blocks(sample)).select(
        F.inline(_map_blocks(build_example))
    )
    examples = checkpoint(
        blocks.select(array_to_vector("values").alias("features"), "label")
    )
    if examples.isEmpty():
        raise TrainingError("The labelled pages have no text blocks to learn from")
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth, maxBins=1024, minInstancesPerNode=20, seed=0
    )
    return _convert_tree_node(classifier.fit(examples)._java_obj.rootNode(), features)


def extract_main_text(pages: DataFrame, tree: Split | bool) -> DataFrame:
    """Return each input `row` with the `main_blocks` of its `html` in page order, and their space-joined `text`.

    A null page, or one without main text, yields no blocks and empty text. Long pages are never truncated.
    """
    main_texts = _map_blocks(
        lambda block, features: F.when(_tree_to_column(tree, features), block["text"])
    )
    blocks = pages.select(input_row_struct(), _parse_blocks(pages).alias("blocks"))
    extracted = blocks.select("row", F.array_compact(main_texts).alias("main_blocks"))
    return extracted.withColumn("text", F.array_join("main_blocks", " "))


def _parse_blocks(pages: DataFrame) -> Column:
    def parse_html(html: bytes) -> list:
        return split_blocks(html.decode(errors="replace"))

    return map_text_rows(
        pages.sparkSession,
        lambda: parse_html,
        BLOCKS_TYPE,
        text_or_empty("html").cast("binary"),
    )


def _map_blocks(func) -> Column:
    """Apply `func(block, features)` to each element of `blocks`. Features of missing neighbours default to zero."""
    blocks = F.col("blocks")

    def build_features(
        block: Column, i: Column, marks_main: Column
    ) -> dict[str, Column]:
        values = {name: block[name] for name in BLOCK_FEATURES} | {
            "page_marks_main": marks_main
        }
        values |= {
            feature: F.get(blocks, i + offset)[name]
            for feature, (offset, name) in NEIGHBOUR_FEATURES.items()
        }
        return {
            feature: F.zeroifnull(value.cast("double"))
            for feature, value in values.items()
        }

    return let(
        F.exists(blocks, lambda block: block["in_main"] & ~block["in_named"]),
        lambda marks_main: F.transform(
            blocks, lambda block, i: func(block, build_features(block, i, marks_main))
        ),
    )


def _tree_to_column(node: Split | bool, features: Mapping[str, Column]) -> Column:
    if not isinstance(node, Split):
        return F.lit(node)
    condition = features[node.feature] <= node.threshold
    return F.when(condition, _tree_to_column(node.at_most, features)).otherwise(
        _tree_to_column(node.above, features)
    )


def _convert_tree_node(node, features: Sequence[str]) -> Split | bool:
    if node.getClass().getSimpleName() == "LeafNode":
        return node.prediction() == 1.0
    split = node.split()
    children = (node.leftChild(), node.rightChild())
    return Split(
        features[split.featureIndex()],
        split.threshold(),
        *(_convert_tree_node(child, features) for child in children),
    )
