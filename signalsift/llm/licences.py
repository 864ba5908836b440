"""Detect each file's licence from its own notice, falling back to the licence file in its nearest ancestor directory.

Notices are matched to templates by cosine similarity of sparse TF-IDF vectors over unigrams and bigrams. Notices are
deduplicated and then scored with a join on their terms, so each is scored once however many files contain it.
Sentences and template-length word windows detect notices embedded in longer lines. Inheritance is resolved by joining
the ancestors of each distinct directory to the directories that contain a licence file.
"""

from collections import defaultdict
from collections.abc import Sequence

import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    get,
    greatest,
    inline,
    lit,
    log,
    log1p,
    lower,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from signalsift.cluster import checkpoint
from signalsift.functions.literals import typed_literal
from signalsift.llm.arrays import let
from signalsift.llm.frames import with_column_once, named, sanitize_text
from signalsift.llm.licence_templates import PROPRIETARY, built_in_templates
from signalsift.operators.joins import lookup, checkpoint_and_measure

# Licence reported when a licence file matches no template.
UNRECOGNISED = "NOASSERTION"
# Broadcast threshold for the template index, measured as JSON. The index size is independent of the file count.
MAX_INDEX_BYTES = 128 << 20

_LICENCE_FILE_PATTERN = r"(?i)^(?:un)?(?:licen[cs]e|copying|copyright)(?:-[\w.-]*|\.(?:txt|md|rst|lesser|lib))?$"
# A passage is treated as a notice if its lowercased text contains one of these keywords.
NOTICE_KEYWORD_PATTERN = (
    r"licen[cs]|copyright|redistribut|gpl|cc[ -]by|cc0"
    r"|rights\W++reserved|public\W++domain|released\W++under|creative\W++commons"
)
# One anchor word per keyword above, used to align a template with a passage.
_ANCHOR_PATTERN = r"license|copyright|redistribut|gpl|^(?:licensing|licensor|cc|reserved|domain|released|commons)$"
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_BREAK_PATTERN = r"[.!?;]\s++(?![0-9])"
_WORD_PATTERN = r"\p{L}++|[0-9]++(?:\.[0-9]++)*+"


def _mentions_licensing(passage: Column) -> Column:
    return lower(passage).rlike(NOTICE_KEYWORD_PATTERN)


def _tokenise(text: Column) -> Column:
    return regexp_extract_all(
        replace(lower(text), lit("licence"), lit("license")), lit(_WORD_PATTERN), 0
    )


def _extract_notices(text: Column, is_licence_file: Column) -> Column:
    """Extract candidate notices from anywhere in the text as a struct of ``paragraphs`` and ``others``.

    ``paragraphs`` holds the paragraphs that mention licensing. ``others`` holds their matching lines, their
    concatenation and, for a licence file, the full text. A line containing only comment markers ends a paragraph.
    """

    def build_notices(paragraphs: Column) -> Column:
        joined = array_join(paragraphs, "\n")
        full_texts = array(joined, when(is_licence_file, text).otherwise(joined))
        others = array_except(
            concat(full_texts, F.filter(split(joined, "\n"), _mentions_licensing)),
            paragraphs,
        )
        return struct(
            array_distinct(paragraphs).alias("paragraphs"), others.alias("others")
        )

    paragraphs = F.filter(split(text, _PARAGRAPH_BREAK_PATTERN), _mentions_licensing)
    return when(
        is_licence_file | _mentions_licensing(text), let(paragraphs, build_notices)
    )


def _anchor_window_sizes(templates: Sequence[tuple[str, str]]) -> Column:
    """Map each anchor word to the word counts ``before`` and ``after`` its first occurrence in each template."""
    sizes = defaultdict(set)
    for _, text in templates:
        words = regex.findall(_WORD_PATTERN, text.lower().replace("licence", "license"))
        for word in filter(regex.compile(_ANCHOR_PATTERN).search, dict.fromkeys(words)):
            sizes[word].add((words.index(word), len(words) - words.index(word) - 1))
    size_map = {
        word: [{"before": b, "after": a} for b, a in sorted(pairs)]
        for word, pairs in sizes.items()
    }
    return typed_literal(size_map, "map<string,array<struct<before int, after int>>>")


def _extract_passages(
    notices: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return ``wording, text, is_whole, length`` for whole notices and for their paragraphs' sentences and windows.

    A window is the span that a template of ``length`` words covers when aligned with the paragraph on an anchor word.
    """
    whole_passages = notices.select(
        "wording", explode(concat("notices.paragraphs", "notices.others")).alias("text")
    )
    paragraphs = notices.select("wording", explode("notices.paragraphs").alias("text"))
    sentences = paragraphs.withColumn(
        "text",
        explode(F.filter(split("text", _SENTENCE_BREAK_PATTERN), _mentions_licensing)),
    )
    first = greatest(col("place") - col("before"), lit(0))
    last = col("place") + col("after")
    length = (col("before") + 1 + col("after")).alias("length")
    windows = (
        with_column_once(paragraphs, "words", _tokenise(col("text")))
        .select("wording", "words", posexplode("words").alias("place", "word"))
        .select(
            "wording",
            "words",
            "place",
            inline(_anchor_window_sizes(templates)[col("word")]),
        )
        .select(
            "wording",
            array_join(F.slice("words", first + 1, last - first + 1), " ").alias(
                "text"
            ),
            length,
        )
    )
    excerpts = sentences.unionByName(windows, allowMissingColumns=True).withColumn(
        "is_whole", lit(False)
    )
    return whole_passages.withColumn("is_whole", lit(True)).unionByName(
        excerpts, allowMissingColumns=True
    )


def _term_frequencies(passages: DataFrame, *keys: str) -> DataFrame:
    """Return the keys, hashed ``term`` and sublinear term frequency ``tf`` for each unigram and bigram in ``text``."""
    tokenised = with_column_once(passages, "words", _tokenise(col("text")))
    next_word = get("words", col("place") + 1)
    terms = array(
        xxhash64("word"), when(next_word.isNotNull(), xxhash64("word", next_word))
    )
    return (
        tokenised.select(*keys, "words", posexplode("words").alias("place", "word"))
        .select(*keys, explode(terms).alias("term"))
        .filter(col("term").isNotNull())
        .groupBy(*keys, "term")
        .agg((1 + log(count("*"))).alias("tf"))
    )


def _idf(num_licences: int, licences_with_term: Column) -> Column:
    return log1p(num_licences / licences_with_term)


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]], num_licences: int
) -> DataFrame:
    """Build an inverted index of the templates as ``term, idf, postings``, with L2-normalised TF-IDF weights."""
    entries = [{"licence": name, "text": text} for name, text in templates]
    entry_array = typed_literal(entries, "array<struct<licence string, text string>>")
    # The templates already fit in driver memory, so use a single partition to avoid a shuffle.
    single_row = spark.range(1).coalesce(1)
    rows = single_row.select(posexplode(entry_array).alias("template", "entry")).select(
        "template", "entry.*"
    )
    weight = col("tf") * col("idf")
    return (
        _term_frequencies(
            rows.withColumn("n_words", size(_tokenise(col("text")))),
            "template",
            "licence",
            "n_words",
        )
        .withColumn(
            "idf",
            _idf(
                num_licences,
                size(collect_set("licence").over(Window.partitionBy("term"))),
            ),
        )
        .withColumn(
            "unit",
            weight / sqrt(F.sum(weight * weight).over(Window.partitionBy("template"))),
        )
        .groupBy("term", "idf")
        .agg(
            collect_list(struct("template", "licence", "n_words", "unit")).alias(
                "postings"
            )
        )
    )


def _find_best_matches(
    notices: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return ``notice, match`` for the ``notice, text, length`` rows that match a template.

    A window is only compared with templates of the same ``length``. Otherwise it could produce a false match by
    cutting off the name of a different licence.
    """
    num_licences = len({licence for licence, _ in templates})
    unique_notices = notices.dropDuplicates(["notice"])
    index, can_broadcast = checkpoint_and_measure(
        _build_template_index(notices.sparkSession, templates, num_licences),
        MAX_INDEX_BYTES,
    )
    index = broadcast(index) if can_broadcast else index
    weight = col("tf") * coalesce("idf", _idf(num_licences, lit(1)))
    known_term = when(col("idf").isNotNull(), struct("term", weight.alias("weight")))
    vectors = (
        _term_frequencies(unique_notices, "notice", "length")
        .join(index.drop("postings"), "term", "left")
        .groupBy("notice", "length")
        .agg(
            sqrt(F.sum(weight * weight)).alias("norm"),
            sqrt(F.sum(known_term["weight"] * known_term["weight"])).alias(
                "known_norm"
            ),
            collect_list(known_term).alias("terms"),
        )
    )
    similarity = F.round(F.sum(col("weight") / col("norm") * col("unit")), 6).alias(
        "similarity"
    )
    return (
        # Prune before the join: known_norm / norm is an upper bound on cosine similarity with any template.
        vectors.filter(F.round(col("known_norm") / col("norm"), 6) >= min_similarity)
        .select("notice", "length", "norm", inline("terms"))
        .join(index, "term")
        .select("notice", "length", "norm", "weight", inline("postings"))
        .filter(col("length").isNull() | (col("length") == col("n_words")))
        .groupBy("notice", "template", "licence")
        .agg(similarity)
        .filter(col("similarity") >= min_similarity)
        .groupBy("notice")
        .agg(
            F.max(
                struct(
                    (col("licence") != PROPRIETARY).alias("grants"),
                    "similarity",
                    "licence",
                )
            ).alias("match")
        )
    )


def _find_direct_matches(
    notices: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return ``wording, match`` for the ``wording, notices`` rows that match a licence. Better matches sort higher."""
    passages = _extract_passages(notices, templates).withColumn(
        "notice", xxhash64("text", "length")
    )
    matches = _find_best_matches(
        passages.select("notice", "text", "length"), templates, min_similarity
    )
    return (
        lookup(
            passages.drop("text", "length"), matches, "notice", col("wording"), "inner"
        )
        .select("wording", "is_whole", "match.*")
        .groupBy("wording", "grants", "licence")
        .agg(
            F.max("similarity").alias("best"),
            F.max(when(col("is_whole"), col("similarity"))).alias("whole"),
        )
        .groupBy("wording")
        .agg(F.max(struct("grants", "best", "whole", "licence")).alias("match"))
    )


def _resolve_inherited_licences(files: DataFrame) -> DataFrame:
    """Return ``directory, inherited`` for directories that contain a licence file and for their descendants."""
    licensed_dirs = (
        files.filter("is_licence_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(
            F.max(struct(size("directory").alias("depth"), "match", "path")).alias(
                "inherited"
            )
        )
    )
    ancestors = transform(
        sequence(lit(0), size("directory")),
        lambda depth: F.slice("directory", 1, depth),
    )
    dir_ancestors = (
        files.select("directory").distinct().withColumn("ancestor", explode(ancestors))
    )
    candidates = lookup(
        dir_ancestors, licensed_dirs, "ancestor", col("directory"), "inner"
    )
    return candidates.groupBy("directory").agg(F.max("inherited").alias("inherited"))


def scan_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_similarity: float = 0.6,
    id_col: str = "doc_id",
    path_col: str = "path",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``path``, ``licence``, ``similarity``, ``origin`` and ``licence_path`` for each file.

    ``templates`` are ``(licence, text)`` pairs and default to the built-in set. ``licence_path`` is the file in which
    the licence was found. ``origin`` is ``licence_file`` for files named like LICENSE or COPYING, ``header`` for other
    files with their own notice, ``inherited``, or ``none``, in which case the other results are null. A licence file
    that matches no template is reported as ``NOASSERTION``, which is also inherited.

    Multiple notices in a file, or licence files in a directory, are ranked by preferring a licence grant over "all
    rights reserved", then the highest similarity, then the highest whole-line or whole-paragraph similarity, then the
    name that sorts last. ``similarity`` is the score of the licence's best whole passage, falling back to its best
    sentence or window if no whole passage reaches ``min_similarity``.

    Paths are split on slashes, ignoring empty and ``.`` segments. A file with a null path inherits nothing, and null
    or empty text has no notice. Each input row, including duplicates, produces one output row. Other columns are not
    read, and empty input returns no rows.
    """
    projected = files.select(
        named(id_col), named(path_col).cast("string"), sanitize_text(text_col)
    ).toDF("id", "path", "text")
    segments = F.filter(split("path", "/"), lambda segment: ~segment.isin("", "."))
    file_name = coalesce(try_element_at(segments, lit(-1)), lit(""))
    projected = projected.withColumn(
        "is_licence_file", file_name.rlike(_LICENCE_FILE_PATTERN)
    )
    scanned = checkpoint(
        with_column_once(
            projected, "notices", _extract_notices(col("text"), col("is_licence_file"))
        )
        .withColumn(
            "directory", F.slice(segments, 1, greatest(size(segments) - 1, lit(0)))
        )
        .withColumn("wording", xxhash64("notices"))
        .drop("text")
    )
    unique_notices = (
        scanned.filter(col("notices").isNotNull())
        .select("wording", "notices")
        .dropDuplicates(["wording"])
    )
    direct_matches = _find_direct_matches(
        unique_notices, templates or built_in_templates(), min_similarity
    )
    file_key = struct("id", "path")
    matched = lookup(scanned.drop("notices"), direct_matches, "wording", file_key)
    has_own_licence = col("is_licence_file") | col("match").isNotNull()
    resolved = when(has_own_licence, struct("match", "path")).otherwise(
        col("inherited").dropFields("depth")
    )
    origin = (
        when(col("is_licence_file"), "licence_file")
        .when(has_own_licence, "header")
        .when(resolved.isNotNull(), "inherited")
        .otherwise("none")
    )
    return lookup(
        matched, _resolve_inherited_licences(matched), "directory", file_key
    ).select(
        col("id").alias(id_col),
        "path",
        when(
            resolved.isNotNull(),
            coalesce(resolved["match"]["licence"], lit(UNRECOGNISED)),
        ).alias("licence"),
        coalesce(resolved["match"]["whole"], resolved["match"]["best"]).alias(
            "similarity"
        ),
        origin.alias("origin"),
        resolved["path"].alias("licence_path"),
    )
