"""Remove lines that appear on too large a fraction of a site's pages, using only Spark built-in functions."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    btrim,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    map_from_entries,
    map_keys,
    md5,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from meterline.llm.frames import look_up, unique_column_name
from meterline.llm.words import WHITE_SPACE, WORD_PATTERN, word_count
from meterline.sources.scratch import materialise, materialise_steps

# Minimum Jaccard similarity of word bigrams for two pages to count as near-duplicates.
_NEAR_DUPLICATE_THRESHOLD = 0.8


def drop_boilerplate_lines(
    docs: DataFrame,
    *,
    site: Column | str = "source",
    max_ratio: float = 0.01,
    min_pages: int = 5,
    min_body_words: int = 50,
) -> DataFrame:
    """Return every row of `docs` with boilerplate lines removed from `text` and counted in `n_dropped_lines`.

    A line is boilerplate for a site if it appears on at least `min_pages` pages and on more than `max_ratio` of the
    site's pages. Text is split on line feeds, and lines are compared after trimming whitespace. `site` is a column
    or an expression, such as the host of a URL.

    A site's pages are its distinct texts, including null, and a null site forms its own group. Near-duplicates of a
    line's representative page count as that same page, so duplicating a document does not turn its body into
    boilerplate. A page with at least `min_body_words` words is left unchanged if it would lose 90% or more of its
    characters; a shorter page containing only boilerplate becomes empty. Blank lines and null texts are preserved,
    and other columns pass through.

    Regardless of page count, a site's boilerplate list is at most 1 / `max_ratio` times its average lines per page.
    Spark broadcasts these lists if their materialised size is small, which avoids shuffling the texts. Otherwise the
    texts are shuffled, and adaptive query execution splits skewed sites.
    """
    if max_ratio <= 0:
        raise ValueError("max_ratio must be positive")
    site = xxhash64(site)
    lines = split("text", "\n")
    texts = docs.select(site.alias("site"), md5("text").alias("page"), "text")
    site_boilerplate = materialise_steps(
        docs.sparkSession, partial(_boilerplate_by_site, texts, max_ratio, min_pages)
    )

    joined, site_hashes_col = look_up(docs, site, site_boilerplate)
    page_hashes_col = unique_column_name(docs, "boilerplate")
    kept_lines_col = unique_column_name(docs, "kept_lines")
    content_lines = F.filter(
        lines,
        lambda line: ~array_contains(page_hashes_col, _line_hash(line)).eqNullSafe(
            True
        ),
    )
    is_mostly_boilerplate = (
        F.length(array_join(kept_lines_col, "\n")) <= F.length("text") / 10
    )
    should_clean = col(kept_lines_col).isNotNull() & ~(
        is_mostly_boilerplate & (word_count(col("text")) >= min_body_words)
    )
    return (
        joined.withColumn(
            page_hashes_col, array_intersect(site_hashes_col, _line_hashes())
        )
        # `explode` blocks predicate pushdown, which would otherwise recompute this expression in a caller's filter.
        .withColumn(
            kept_lines_col,
            explode(array(when(array_size(page_hashes_col) > 0, content_lines))),
        )
        .withColumns(
            {
                "text": when(should_clean, array_join(kept_lines_col, "\n")).otherwise(
                    col("text")
                ),
                "n_dropped_lines": when(
                    should_clean, F.size(lines) - F.size(kept_lines_col)
                )
                .otherwise(0)
                .cast("long"),
            }
        )
        .drop(site_hashes_col, page_hashes_col, kept_lines_col)
    )


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if it is blank."""
    trimmed = btrim(line, lit(WHITE_SPACE))
    return when(trimmed != "", xxhash64(trimmed))


def _line_hashes() -> Column:
    return array_compact(transform(split("text", "\n"), _line_hash))


def _bigram_hashes(words: Column) -> Column:
    """Return the distinct word bigram hashes. The last word is also hashed on its own."""
    next_words = F.slice(words, 2, array_size(words))
    return array_distinct(
        zip_with(words, next_words, lambda word, next_word: xxhash64(word, next_word))
    )


def _boilerplate_by_site(
    texts: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return each site's boilerplate line hashes. Partial aggregation keeps frequent lines from becoming hot keys."""
    distinct_lines = array_distinct(
        transform(split("text", "\n"), lambda line: btrim(line, lit(WHITE_SPACE)))
    )
    line_structs = transform(
        array_remove(distinct_lines, ""),
        lambda content: struct(
            xxhash64(content).alias("line"), F.length(content).alias("length")
        ),
    )
    pages = materialise(
        texts.select("site", "page", line_structs.alias("lines")).distinct()
    )
    page_counts = materialise(pages.groupBy("site").agg(count("*").alias("site_pages")))

    def find_frequent_lines(lines: DataFrame) -> DataFrame:
        # Materialise so the join need not preserve partitioning by site for the next step and can split skewed sites.
        return materialise(
            lines.groupBy("site", "line")
            .agg(count("*").alias("pages"))
            .filter(col("pages") >= min_pages)
            .join(page_counts, "site")
            .filter(col("pages") / col("site_pages") > max_ratio)
            .select("site", "line")
        )

    representatives = materialise(
        _select_representative_pages(
            pages, find_frequent_lines(pages.select("site", inline("lines")))
        )
    )
    return (
        find_frequent_lines(_merge_near_duplicates(texts, representatives))
        .groupBy("site")
        .agg(collect_list("line").alias("lines"))
    )


def _select_representative_pages(
    pages: DataFrame, frequent_lines: DataFrame
) -> DataFrame:
    """Select a representative page (`typical`) for each frequent line.

    Among pages containing the line, maximise the length of frequent lines minus the length of all other lines.
    In a group of near-duplicates, this selects the least edited page.
    """
    size = aggregate("lines.length", lit(0), lambda total, length: total + length)
    score = 2 * F.sum("length").over(Window.partitionBy("site", "page")) - col("size")
    return (
        pages.withColumn("size", size)
        .select("site", "page", "size", inline("lines"))
        .join(frequent_lines, ["site", "line"])
        .withColumn("lead", score)
        .groupBy("site", "line")
        .agg(F.max(struct("lead", "page"))["page"].alias("typical"))
    )


def _merge_near_duplicates(texts: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return distinct (`site`, `page`, `line`) rows for frequent lines.

    Near-duplicates of a line's representative page are mapped to that page.
    """
    words = regexp_extract_all("text", lit(WORD_PATTERN), 0)
    bigrams = _bigram_hashes(col("words"))
    representative_bigrams = materialise(
        texts.join(
            representatives.select(col("typical").alias("page")), "page", "left_semi"
        )
        .select("page", "text")
        .distinct()
        .withColumn("words", words)
        .select(col("page").alias("typical"), bigrams.alias("typical_pairs"))
    )
    representatives_by_site = materialise(
        representatives.groupBy("site").agg(
            map_from_entries(collect_list(struct("line", "typical"))).alias(
                "typical_of"
            )
        )
    )
    representative_by_line = col("typical_of")
    overlap = F.size(array_intersect("pairs", "typical_pairs"))
    is_near_duplicate = (
        overlap / (F.size("pairs") + F.size("typical_pairs") - overlap)
        >= _NEAR_DUPLICATE_THRESHOLD
    )
    return (
        texts.join(representatives_by_site, "site")
        .withColumn(
            "common", array_intersect(map_keys(representative_by_line), _line_hashes())
        )
        .withColumn("words", when(array_size("common") > 0, words))
        .withColumn("pairs", bigrams)
        .withColumn(
            "typicals", transform("common", lambda line: representative_by_line[line])
        )
        .withColumn("typical", explode(array_distinct("typicals")))
        .withColumn(
            "lines",
            F.filter(
                "common", lambda _, index: col("typicals")[index] == col("typical")
            ),
        )
        .join(representative_bigrams, "typical")
        .withColumn(
            "page", when(is_near_duplicate, col("typical")).otherwise(col("page"))
        )
        .select("site", "page", explode("lines").alias("line"))
        .distinct()
    )
