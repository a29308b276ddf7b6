"""Extract the main text of web pages by removing substrings that repeat across pages of the same host.

Each host's pages are hash-partitioned into shards of bounded size. Each shard concatenates its pages' token streams
and finds repeated substrings with a suffix array. The results are aggregated per host, and blocks covered by repeated
substrings are removed.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from meterline.llm.frames import Rows, map_rows
from meterline.llm.html_blocks import FURNITURE, MAIN, Block, parse_blocks
from meterline.llm.suffix_array import common_prefix_lengths, suffix_array
from meterline.llm.url_filter import url_host
from meterline.llm.words import coverage_mask, window_hashes, word_hashes
from meterline.sources.scratch import materialise

_SUBSTRINGS_SCHEMA = "host long, shard int, substring long, pages long, first_story long, last_story long, host_pages long"
_EXTRACTED_SCHEMA = "page_id long, url string, text string, n_chars long, n_repeated_blocks long, n_marked_blocks long"
# Per-page overhead added to the HTML size when sizing shards.
_PAGE_BYTES = 256


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for classifying repeated text as boilerplate.

    A repeated substring must span at least `min_tokens` tokens (words and block starts) and occur on pages with
    different content, so duplicates of an article do not cause its removal. A block is removed if repeated substrings
    cover at least `min_cover` of it. Because articles quote each other, only the host's template counts within main
    content: substrings that occur on at least `template_share` of its pages and on at least `template_pages` pages.
    """

    min_tokens: int = 8
    min_cover: float = 0.8
    template_share: float = 0.6
    template_pages: int = 5


def extract_main_text(
    pages: DataFrame,
    *,
    thresholds: BoilerplateThresholds = BoilerplateThresholds(),
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Return each row's `page_id`, `url`, main `text` (one block per line) and `n_chars` (length in code points).

    `n_repeated_blocks` counts blocks removed as repeated text. `n_marked_blocks` counts additional blocks removed
    based on markup, which is needed because small hosts have little repetition and comments or ads may never repeat.
    Null or empty HTML yields empty text, pages without a host are grouped as one host, duplicate rows are preserved,
    and other columns are ignored.

    Pages are parsed once and shuffled once, as compressed blocks. Each task holds at most about `shard_bytes` of them.
    """
    shards = _parse_and_shard_pages(pages, shard_bytes).repartition("host", "shard")
    substring_window = Window.partitionBy("host", "substring")
    page_count = F.sum("pages").over(substring_window)
    is_template = (page_count >= thresholds.template_pages) & (
        page_count >= thresholds.template_share * col("host_pages")
    )
    repeated_substrings = (
        shards.groupBy("host", "shard")
        .applyInArrow(
            lambda shard: _compute_substring_stats(shard, thresholds),
            _SUBSTRINGS_SCHEMA,
        )
        .withColumn(
            "is_repeat",
            F.min("first_story").over(substring_window)
            < F.max("last_story").over(substring_window),
        )
        .select(
            "host", "shard", "substring", is_template.alias("is_template"), "is_repeat"
        )
        .filter("is_repeat")
    )
    return (
        shards.groupBy("host", "shard")
        .cogroup(repeated_substrings.groupBy("host", "shard"))
        .applyInArrow(
            lambda shard, repeats: _remove_boilerplate(shard, repeats, thresholds),
            _EXTRACTED_SCHEMA,
        )
    )


def _parse_and_shard_pages(pages: DataFrame, shard_bytes: int) -> DataFrame:
    html = coalesce("html", lit(""))
    pages = pages.select(
        col("page_id").cast("long"),
        "url",
        xxhash64(url_host(col("url"))).alias("host"),
        html.alias("html"),
    )
    n_shards = ceil(F.sum(octet_length("html") + _PAGE_BYTES) / shard_bytes)
    host_stats = pages.groupBy("host").agg(
        n_shards.alias("shards"), count("*").alias("host_pages")
    )
    shard = pmod(xxhash64("page_id", "url", "html"), coalesce("shards", lit(1))).cast(
        "int"
    )
    pages_with_stats = pages.join(
        materialise(host_stats.filter(col("shards") > 1)), "host", "left"
    )

    def parse_pages(rows: Rows) -> Rows:
        compressor = zstandard.ZstdCompressor(level=1)
        for *metadata, raw_html in rows:
            yield *metadata, compressor.compress(
                json.dumps(parse_blocks(raw_html), ensure_ascii=False).encode()
            )

    rows = pages_with_stats.select(
        "page_id",
        "url",
        "host",
        shard.alias("shard"),
        "host_pages",
        make_valid_utf8("html"),
    )
    return map_rows(
        rows,
        parse_pages,
        "page_id long, url string, host long, shard int, host_pages long, blocks binary",
    )


class _TokenStream:
    """The concatenated tokens of a shard's pages. Each block contributes one token for its tag and one per word."""

    def __init__(self, shard: pa.Table, width: int):
        decompress = zstandard.ZstdDecompressor().decompress
        self.pages = [
            [Block(*block) for block in json.loads(decompress(page))]
            for page in shard["blocks"].to_pylist()
        ]
        self.blocks = [block for page in self.pages for block in page]
        self.block_lengths = np.array(
            [block.text.count(" ") + 2 for block in self.blocks], np.int64
        )
        self.tokens = word_hashes(
            " ".join(f"<{block.tag}> {block.text}" for block in self.blocks).encode()
        )
        self.is_main = np.repeat(
            np.array([block.place == MAIN for block in self.blocks], bool),
            self.block_lengths,
        )
        block_to_page = np.arange(len(self.pages)).repeat(
            [len(page) for page in self.pages]
        )
        self.page_of = block_to_page.repeat(self.block_lengths)
        # Hash each window of `width` tokens to a key that is stable across shards, and flag windows within one page.
        self.substrings = window_hashes(self.tokens, width).view(np.int64)
        self.within_page = np.zeros(len(self.tokens), bool)
        self.within_page[: len(self.substrings)] = (
            self.page_of[: len(self.substrings)] == self.page_of[width - 1 :]
        )


def _content_hash(blocks: Sequence[Block]) -> int:
    """Hash a page's text, excluding page chrome, to identify pages with identical content."""
    return (
        xxh3_64_intdigest(
            "\n".join(
                block.text for block in blocks if block.place != FURNITURE
            ).encode()
        )
        >> 1
    )


def _compute_substring_stats(
    shard: pa.Table, thresholds: BoilerplateThresholds
) -> pa.Table:
    """Return the page count and min/max content hash for each candidate boilerplate substring in a shard.

    Suffixes sharing a prefix of `min_tokens` are adjacent in the suffix array. A substring outside the main content
    is reported even if it occurs only once, since it may also occur in another shard. A template appears on most of
    a host's pages and pages are hash-partitioned, so a substring within main content must reach one tenth of
    `template_share` in the shard to be reported.
    """
    stream = _TokenStream(shard, thresholds.min_tokens)
    suffixes = suffix_array(stream.tokens, thresholds.min_tokens)
    suffixes = suffixes[stream.within_page[suffixes]]
    is_interval_start = (
        common_prefix_lengths(stream.tokens, suffixes, thresholds.min_tokens)
        < thresholds.min_tokens
    )
    starts = np.flatnonzero(is_interval_start)
    page_indices = stream.page_of[suffixes]

    occurrences = np.sort(
        (is_interval_start.cumsum() - 1) * shard.num_rows + page_indices
    )
    page_counts = np.add.reduceat(
        np.diff(occurrences, prepend=-1) > 0, starts, dtype=np.int64
    )
    content_hashes = np.array(
        [_content_hash(blocks) for blocks in stream.pages], np.int64
    )[page_indices]
    is_candidate = np.logical_or.reduceat(~stream.is_main[suffixes], starts)
    is_candidate |= page_counts >= thresholds.template_share / 10 * shard.num_rows
    host_pages = shard["host_pages"][0].as_py()
    if host_pages is None:
        host_pages = shard.num_rows
        is_candidate = is_candidate & (page_counts > 1)
    return pa.table(
        {
            "host": pa.repeat(shard["host"][0], is_candidate.sum()),
            "shard": pa.repeat(shard["shard"][0], is_candidate.sum()),
            "substring": stream.substrings[suffixes[starts[is_candidate]]],
            "pages": page_counts[is_candidate],
            "first_story": np.minimum.reduceat(content_hashes, starts)[is_candidate],
            "last_story": np.maximum.reduceat(content_hashes, starts)[is_candidate],
            "host_pages": np.full(is_candidate.sum(), host_pages),
        }
    )


def _remove_boilerplate(
    shard: pa.Table, repeats: pa.Table, thresholds: BoilerplateThresholds
) -> pa.Table:
    stream = _TokenStream(shard, thresholds.min_tokens)

    def compute_coverage(substrings: pa.ChunkedArray) -> np.ndarray:
        is_match = pc.is_in(stream.substrings, substrings).to_numpy(
            zero_copy_only=False
        )
        starts = np.flatnonzero(is_match & stream.within_page[: len(is_match)])
        return coverage_mask(starts, thresholds.min_tokens, len(stream.tokens))

    template_substrings = repeats["substring"].filter(repeats["is_template"])
    is_covered = np.where(
        stream.is_main,
        compute_coverage(template_substrings),
        compute_coverage(repeats["substring"]),
    )
    covered_tokens = np.add.reduceat(
        is_covered, stream.block_lengths.cumsum() - stream.block_lengths, dtype=np.int64
    )
    is_repeated = iter(
        (covered_tokens >= thresholds.min_cover * stream.block_lengths).tolist()
    )

    texts, counts = [], []
    for blocks in stream.pages:
        unique_blocks = [block for block in blocks if not next(is_repeated)]
        content_lines = [
            block.text for block in unique_blocks if block.place != FURNITURE
        ]
        texts.append("\n".join(content_lines))
        counts.append(
            (
                len(texts[-1]),
                len(blocks) - len(unique_blocks),
                len(unique_blocks) - len(content_lines),
            )
        )
    count_columns = dict(
        zip(("n_chars", "n_repeated_blocks", "n_marked_blocks"), np.array(counts).T)
    )
    return pa.table(
        {
            "page_id": shard["page_id"],
            "url": shard["url"],
            "text": texts,
            **count_columns,
        }
    )
