"""Main text extraction from web pages using shallow text features (Kohlschütter et al., WSDM 2010).

A decision tree classifies each block using the word counts and link densities of the block and its two neighbours, plus
a few markup hints. Python only splits pages into blocks; feature extraction, prediction and concatenation are per-row
Spark expressions, so no shuffle is needed.
"""

from __future__ import annotations

from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from paystrata.llm import batches
from paystrata.llm.columns import bind_once, with_struct_fields
from paystrata.llm.html_blocks import Block, extract_text_blocks
from paystrata.llm.thresholds import Condition, Examples

_SEPARATOR = "\n\n"
# Force these splits first. Word counts and link densities mean different things with and without semantic markup,
# and a small training set is not enough to learn that interaction.
_INITIAL_SPLITS = (
    Condition("in_furniture", True, 0.5),
    Condition("in_article", True, 0.5),
)
_BLOCKS_TYPE = pa.list_(
    pa.struct(
        zip(
            Block._fields,
            [pa.string(), pa.int64(), *[pa.float64()] * 2, *[pa.bool_()] * 4],
        )
    )
)


class DecisionTree(NamedTuple):
    """A split condition with a subtree for each outcome. Leaves are booleans, where True means main text."""

    condition: Condition
    if_true: DecisionTree | bool
    if_false: DecisionTree | bool


def example_pages(spark: SparkSession) -> DataFrame:
    """Load the small bundled dataset of synthetic `html` pages, each labelled with its `main_text`."""
    source = Path(__file__).with_name("example_pages.txt").read_text(encoding="utf-8")
    pages = [
        [line for line in page.splitlines() if not line.startswith("#")]
        for page in source.split("\n\n")
    ]

    def parse_main_text(lines: list[str]) -> str:
        return _SEPARATOR.join(
            block.text
            for line in lines
            if line[0] == "+"
            for block in extract_text_blocks(line[2:])
        )

    html = ["".join(line[2:] for line in lines) for lines in pages]
    return spark.createDataFrame(
        pa.table({"html": html, "main_text": list(map(parse_main_text, pages))})
    )


def train_block_tree(
    labelled_pages: DataFrame, max_depth: int = 7, max_blocks: int = 50_000
) -> DecisionTree | bool:
    """Train a tree on up to `max_blocks` blocks from `html`. Blocks matching a `main_text` paragraph are positive."""
    blocks = labelled_pages.select(
        "main_text",
        F.posexplode(_extract_block_features(F.col("html"))).alias("at", "block"),
    )
    label = F.array_contains(
        F.split(F.coalesce("main_text", F.lit("")), _SEPARATOR), F.col("block.text")
    )
    return _grow_tree(
        Examples.sample(
            blocks.select("at", "block.*", label.alias("label")), max_blocks
        ),
        max_depth,
    )


def extract_main_text(pages: DataFrame, tree: DecisionTree | bool) -> DataFrame:
    """Add `text` (all `html` blocks classified as main text, separated by blank lines) and its length, `n_chars`.

    Null or empty pages and pages without main text yield an empty string. Each result depends only on the row's `html`.
    """
    main_blocks = F.filter(
        _extract_block_features(F.col("html")),
        lambda block: _predict_main_text(tree, block["features"]),
    )
    extracted = with_struct_fields(
        pages, F.struct(F.concat_ws(_SEPARATOR, main_blocks["text"]).alias("text"))
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def _extract_block_features(html: Column) -> Column:
    """Return a page's blocks as an array of structs with `text` and `features` fields."""

    def featurize_blocks(blocks: Column, article_share: Column) -> Column:
        def featurize_block(block: Column, idx: Column) -> Column:
            features = {
                "in_furniture": block["in_furniture"],
                "in_article": block["in_article"],
                "page_article_share": article_share,
                "box_weight": block["box_weight"],
                "heading": block["heading"],
                "in_paragraph": block["in_paragraph"],
            }
            for prefix, source in (
                ("", block),
                ("previous_", F.get(blocks, idx - 1)),
                ("next_", F.get(blocks, idx + 1)),
            ):
                features |= {
                    prefix + name: F.zeroifnull(source[name])
                    for name in ("words", "link_density")
                }
            feature_struct = F.struct(
                *(value.cast("double").alias(name) for name, value in features.items())
            )
            return F.struct(
                block["text"].alias("text"), feature_struct.alias("features")
            )

        return F.transform(blocks, featurize_block)

    blocks = batches.make_text_udf(
        _parse_pages, from_arrow_type(_BLOCKS_TYPE).simpleString()
    )(html)
    return bind_once(
        blocks,
        lambda parsed: bind_once(
            _article_share(parsed), lambda share: featurize_blocks(parsed, share)
        ),
    )


def _article_share(blocks: Column) -> Column:
    """Return the fraction of non-boilerplate words inside article markup, or 0 if the page has no such markup."""
    content = F.filter(blocks, lambda block: ~block["in_furniture"])
    article = F.filter(content, lambda block: block["in_article"])
    article_words, total_words = (
        F.aggregate(group["words"], F.lit(0.0), lambda acc, x: acc + x)
        for group in (article, content)
    )
    return article_words / F.greatest(total_words, F.lit(1.0))


def _parse_pages(pages: pa.Array) -> pa.Array:
    raw_pages = pages.cast(pa.large_binary()).to_pylist()
    return pa.array(
        [
            extract_text_blocks((html or b"").decode(errors="replace"))
            for html in raw_pages
        ],
        _BLOCKS_TYPE,
    )


def _grow_tree(
    examples: Examples,
    depth: int,
    forced_splits: tuple[Condition, ...] = _INITIAL_SPLITS,
) -> DecisionTree | bool:
    """Apply `forced_splits` first, then choose the splits that most reduce Gini impurity, as in CART."""
    positives = examples.labels.sum()
    negatives = (~examples.labels).sum()

    def impurity(n_pos: np.ndarray, n_neg: np.ndarray) -> np.ndarray:
        return n_pos * n_neg / (n_pos + n_neg)

    def gain(n_pos: np.ndarray, n_neg: np.ndarray) -> np.ndarray:
        return (
            impurity(positives, negatives)
            - impurity(n_pos, n_neg)
            - impurity(positives - n_pos, negatives - n_neg)
        )

    forced_splits = tuple(
        split
        for split in forced_splits
        if len(set(split.holds(examples.features))) == 2
    )
    if not (
        depth
        and positives
        and negatives
        and (
            condition := (
                forced_splits[0] if forced_splits else examples.best_condition(gain)
            )
        )
    ):
        return bool(positives >= negatives)
    matches = condition.holds(examples.features)
    branches = [
        _grow_tree(examples.where(mask), depth - 1, forced_splits)
        for mask in (matches, ~matches)
    ]
    return (
        branches[0]
        if branches[0] == branches[1]
        else DecisionTree(condition, *branches)
    )


def _predict_main_text(tree: DecisionTree | bool, features: Column) -> Column:
    if isinstance(tree, bool):
        return F.lit(tree)
    if_true = _predict_main_text(tree.if_true, features)
    if_false = _predict_main_text(tree.if_false, features)
    return F.when(tree.condition.holds(features), if_true).otherwise(if_false)
