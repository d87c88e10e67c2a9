"""Extract the main text of web pages with a two-pass, rule-based block classifier (based on Pomikálek, 2011).

The first pass classifies each block independently. Unlike menus and keyword lists, body text is long and has a high
stop word density and a low link density. A block that is too short to classify is left ambiguous, and in the second
pass inherits the label of the nearest good or bad blocks before and after it.

Markup is used as an additional signal, since text alone cannot distinguish a user comment from an article. Blocks
marked as boilerplate (``FURNITURE``) are dropped and never count as neighbours. Inside the article, a block with few
stop words, such as a table or text in another language, is ambiguous rather than bad. Article boundaries count as
good neighbours, while page boundaries count as bad.

Python is only used to parse pages into blocks. Both passes are column expressions over each page's block array, so
no shuffle is needed.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    array_size,
    arrow_udf,
    concat,
    flatten,
    left,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    reverse,
    transform,
    when,
    zip_with,
)

from shotlake.llm.arrays import map_slices
from shotlake.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    HEADINGS,
    PARAGRAPHS,
    parse_blocks,
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he her his i if in is it its not of on or she that the their
    they this to was we were which will with you
    als am auch auf aus bei das dass dem den der des die ein eine einen er für hat ich im ist mit nach nicht sich sie
    sind und von war wie wird zu
    au aux avec ce dans de du elle en est et il je la le les mais ne nous ou par pas plus pour que qui se sont sur
    un une
    al como con del el es las lo los más no para pero por su sus una y""".split()
)

# First-pass labels. Each is a single character so that a page's labels can be concatenated into a string.
GOOD = "G"
BAD = "B"
NEARLY_GOOD = "N"
SHORT = "S"
SKIPPED = "-"
_EDGE = "E"

_BLOCK_FIELDS = {
    "text": pa.string(),
    "tag": pa.string(),
    "link_chars": pa.int64(),
    "zone": pa.string(),
}


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for first-pass classification. Lengths are in characters.

    A block is bad if the fraction of its characters in links exceeds ``link_density``, or ``paragraph_link_density``
    for article paragraphs. Otherwise, a block below ``short_length`` is short. A block whose stop word density reaches
    ``stop_density`` is good if its length is at least ``long_length``, and nearly good if not. The page title is good.
    """

    short_length: int = 70
    long_length: int = 200
    stop_density: float = 0.2
    link_density: float = 0.33
    paragraph_link_density: float = 0.75
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Replace ``html`` with the main ``text``, one line per retained block, and its code point count ``n_chars``.

    Null, empty and boilerplate-only pages yield an empty string. Pages are never truncated, and invalid UTF-8 bytes
    become U+FFFD. All rows are preserved, including duplicates, and an empty table stays empty. Other columns are
    passed through, except for existing ``text`` and ``n_chars`` columns, which are overwritten.
    """
    content_blocks = F.filter(
        classify_blocks("html", thresholds), lambda block: block["kept"]
    )
    extracted = pages.withColumn("text", array_join(content_blocks["text"], "\n")).drop(
        "html"
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def classify_blocks(
    html: Column | str, thresholds: BlockThresholds = BlockThresholds()
) -> Column:
    """Return all blocks of a page with their metrics, first-pass ``label`` and ``kept`` flag."""

    @arrow_udf(
        "array<struct<text: string, tag: string, link_chars: long, zone: string>>"
    )
    def parse_blocks_udf(pages: pa.Array) -> pa.Array:
        return map_slices(_parse_pages, pages)

    with_metrics = transform(
        parse_blocks_udf(html), lambda block: _add_block_metrics(block, thresholds)
    )
    labelled = transform(
        with_metrics,
        lambda block: block.withField("label", _initial_label(block, thresholds)),
    )
    # The second pass references the array three times. Bind it to a lambda argument so it is evaluated only once.
    return transform(array(labelled), _classify_by_context)[0]


def _parse_pages(pages: pa.Array) -> pa.Array:
    sources = (
        (raw or b"").decode("utf-8-sig", "replace")
        for raw in pages.cast(pa.large_binary()).to_pylist()
    )
    return pa.array(
        [parse_blocks(source) for source in sources], pa.list_(pa.struct(_BLOCK_FIELDS))
    )


def _add_block_metrics(block: Column, thresholds: BlockThresholds) -> Column:
    words = regexp_extract_all(lower(block["text"]), lit(r"""[^ .,;:!?"()]+"""), 0)
    stop_words = F.filter(words, lambda word: word.isin(*sorted(thresholds.stop_words)))
    return (
        block.withField("length", length(block["text"]))
        .withField(
            "stop_density",
            array_size(stop_words) / (regexp_count(block["text"], lit(" ")) + 1),
        )
        .withField("link_density", block["link_chars"] / length(block["text"]))
    )


def _is_paragraph(block: Column) -> Column:
    return block["tag"].isin(*sorted(PARAGRAPHS))


def _is_heading(block: Column) -> Column:
    return block["tag"].isin(*sorted(HEADINGS))


def _initial_label(block: Column, thresholds: BlockThresholds) -> Column:
    in_article = block["zone"] == ARTICLE
    is_long = block["length"] >= thresholds.long_length
    is_prose = in_article & (_is_paragraph(block) | _is_heading(block))
    max_link_density = when(is_prose, thresholds.paragraph_link_density).otherwise(
        thresholds.link_density
    )
    return (
        when(block["zone"] == FURNITURE, SKIPPED)
        .when((block["tag"] == "h1") & (in_article | (block["link_chars"] == 0)), GOOD)
        .when(block["link_density"] > max_link_density, BAD)
        .when(block["text"].contains("©") & ~is_prose & ~is_long, BAD)
        .when(block["length"] < thresholds.short_length, SHORT)
        .when(
            block["stop_density"] >= thresholds.stop_density,
            when(is_long, GOOD).otherwise(NEARLY_GOOD),
        )
        .when(in_article, NEARLY_GOOD)
        .otherwise(BAD)
    )


def _classify_by_context(blocks: Column) -> Column:
    labels = blocks["label"]
    prev_labels = _forward_fill_labels(labels)
    next_labels = reverse(_forward_fill_labels(reverse(labels)))
    neighbours = zip_with(
        prev_labels,
        next_labels,
        lambda prev_label, next_label: array(prev_label, next_label),
    )
    return zip_with(
        blocks,
        neighbours,
        lambda block, pair: block.withField("kept", _should_keep_block(block, pair)),
    )


def _forward_fill_labels(labels: Column) -> Column:
    """Forward-fill the last good or bad label, starting from ``_EDGE``. Filling whole runs keeps this linear."""
    runs = regexp_extract_all(
        concat(lit(_EDGE), array_join(labels, "")), lit(f".[^{GOOD}{BAD}]*+"), 0
    )
    filled = flatten(
        transform(runs, lambda run: array_repeat(left(run, lit(1)), length(run)))
    )
    return F.slice(filled, 2, array_size(labels))


def _should_keep_block(block: Column, neighbours: Column) -> Column:
    """Return whether to keep a block, based on the labels of its neighbours.

    A good or bad block is its own neighbour on both sides. If the neighbours disagree, a heading takes the label of
    the next one. Any other block is kept if it is nearly good, or is a paragraph that follows good text or starts
    the article.
    """
    in_article = block["zone"] == ARTICLE
    prev_good, next_good = (
        (neighbours[side] == GOOD) | ((neighbours[side] == _EDGE) & in_article)
        for side in (0, 1)
    )
    return (
        when(block["label"] == SKIPPED, False)
        .when((prev_good == next_good) | _is_heading(block), next_good)
        .otherwise(
            (block["label"] == NEARLY_GOOD)
            | (_is_paragraph(block) & (prev_good | in_article))
        )
    )
