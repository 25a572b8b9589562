"""Extract the main text of web pages with a conditional random field (CRF) over their leaf blocks.

A labelled page is a row with ``html`` and ``main_text`` columns; blocks in ``main_text`` are separated by blank
lines. Labels can be annotated manually or derived from crawled pages that use semantic article markup.
"""

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from tallystick.llm.crf import LinearChainCRF, fit_crf
from tallystick.llm.frames import draw, cache_per_worker, limit_arrow_batch_size
from tallystick.llm.html_blocks import CONTENT, Block, Element, leaf_blocks
from tallystick.llm.text import readable

MAX_TRAINING_PAGES = 1_200
BLOCK_SEPARATOR = "\n\n"

_ARTICLE_TAGS = frozenset({"article", "main"})
_SENTENCE_ENDS = tuple('.!?…。"”')


def extract_block_features(blocks: Sequence[Block]) -> list[list[str]]:
    """Return the CRF features of each block in a page, based on its ancestors, roles, text and context."""
    direct_chars, nested_chars = Counter(), Counter()
    for text, link_density, element in blocks:
        if element.nearest_role in (None, CONTENT) and "comment" not in element.roles:
            non_link_chars = len(text) * (1 - link_density)
            direct_chars[element.container] += non_link_chars
            nested_chars.update(
                dict.fromkeys(
                    (element.container, element.outer_container), non_link_chars
                )
            )
    total_chars = sum(direct_chars.values()) or 1
    max_chars = max(direct_chars.values(), default=0)
    has_content_markup = any(block.element.roles == {CONTENT} for block in blocks)

    def build_features(text: str, link_density: float, element: Element) -> list[str]:
        role = element.nearest_role
        tag = element.block_tag
        length_bucket = min((len(text) // 12).bit_length(), 6)
        region = (
            "furniture"
            if role not in (None, CONTENT)
            else role or f"unmarked:{has_content_markup}"
        )
        return [
            f"region={region}",
            f"nearest={role}",
            f"tag={tag}",
            f"tag={tag}&nearest={role}&content={CONTENT in element.roles}",
            *(
                f"ancestor={ancestor}"
                for ancestor in sorted(element.ancestors - {"html", "body"})
            ),
            *(f"role={role}" for role in sorted(element.roles)),
            *(f"name={name}" for name in element.names),
            f"length={length_bucket}&{region}",
            f"links={round(3 * link_density)}",
            f"links={round(3 * link_density)}&{region}",
            f"sentence={text.endswith(_SENTENCE_ENDS)}&{region}",
            f"copyright={'©' in text}",
            f"densest={direct_chars[element.container] == max_chars}&{region}",
            f"container_share={round(4 * nested_chars[element.container] / total_chars)}&{region}",
            f"outer_share={round(4 * direct_chars[element.outer_container] / total_chars)}&{region}",
        ]

    return [build_features(*block) for block in blocks]


def label_blocks(blocks: Sequence[Block], main_text: str) -> list[bool]:
    """Label the blocks that make up ``main_text``, matching in order. Segments that match no block are skipped."""
    block_texts = {block.text for block in blocks}
    segments = (
        " ".join(segment.split())
        for segment in reversed(main_text.split(BLOCK_SEPARATOR))
    )
    pending = [segment for segment in segments if segment in block_texts]
    labels = []
    for block in blocks:
        labels.append(pending[-1:] == [block.text])
        if labels[-1]:
            pending.pop()
    return labels


def main_text(html: str, model: LinearChainCRF) -> str:
    """Return the text of the blocks that the model classifies as the page's main content."""
    blocks = leaf_blocks(html)
    labels = model.best_labels(extract_block_features(blocks))
    return BLOCK_SEPARATOR.join(
        block.text for block, is_main in zip(blocks, labels) if is_main
    )


def sample_pages(pages: DataFrame, sample_size: int) -> DataFrame:
    """Deterministically sample up to ``sample_size`` deduplicated rows by the hash of their ``html``."""
    candidates = pages.filter(draw("html") * pages.count() < 4 * sample_size).distinct()
    return candidates.orderBy(draw("html")).limit(sample_size)


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Derive labelled pages from those that have an ``article`` or ``main`` element.

    The main text is the content of that element, excluding boilerplate such as menus, ads and comments.
    """

    def is_main_content(block: Block) -> bool:
        element = block.element
        allowed_roles = {CONTENT, "header"} if element.block_tag == "h1" else {CONTENT}
        return (
            bool(element.ancestors & _ARTICLE_TAGS) and element.roles <= allowed_roles
        )

    def extract_article_text(html_batch: pa.Array) -> pa.Array:
        block_texts = (
            [block.text for block in leaf_blocks(html) if is_main_content(block)]
            for html in html_batch.to_pylist()
        )
        return pa.array(map(BLOCK_SEPARATOR.join, block_texts), pa.string())

    limit_arrow_batch_size(pages.sparkSession)
    labelled = pages.select(
        "html",
        arrow_udf(extract_article_text, "string")(readable("html")).alias("main_text"),
    )
    return labelled.filter("main_text <> ''")


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> LinearChainCRF:
    """Fit the CRF on at most ``max_pages`` labelled pages.

    Pages are parsed on the executors, and only features and labels are collected. Pages with a null
    ``main_text`` are ignored. A model trained on no pages extracts nothing.
    """
    example_type = pa.struct(
        {"items": pa.list_(pa.list_(pa.string())), "labels": pa.list_(pa.bool_())}
    )

    def build_examples(html_batch: pa.Array, main_texts: pa.Array) -> pa.Array:
        parsed = zip(map(leaf_blocks, html_batch.to_pylist()), main_texts.to_pylist())
        return pa.array(
            [
                (extract_block_features(blocks), label_blocks(blocks, text))
                for blocks, text in parsed
            ],
            example_type,
        )

    limit_arrow_batch_size(labelled_pages.sparkSession)
    valid_pages = labelled_pages.filter("main_text IS NOT NULL").select(
        "html", "main_text"
    )
    examples_udf = arrow_udf(
        build_examples, "items array<array<string>>, labels array<boolean>"
    )
    examples = sample_pages(valid_pages, max_pages).select(
        examples_udf(*map(readable, valid_pages.columns)).alias("page")
    )
    return fit_crf(examples.select("page.*").collect())


def extract_main_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add the main ``text`` of each full ``html`` document and its length ``n_chars``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in document
    order with a blank line. Null pages and pages without main content produce an empty string. Rows are processed
    independently, so duplicates and null ids need no special handling. Existing ``text`` and ``n_chars`` columns
    are overwritten.
    """
    limit_arrow_batch_size(pages.sparkSession)
    get_model = cache_per_worker(pages.sparkSession, LinearChainCRF, *model)

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, get_model()) for html in html_batch.to_pylist()],
            pa.string(),
        )

    extracted = pages.withColumn(
        "text", arrow_udf(extract_batch, "string")(readable("html"))
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))
