"""Detect personal data (PII) with regex seed rules and bootstrapped context patterns.

Email addresses, IP addresses, card numbers and phone numbers are the seeds. The one or two words before or after
them are lexical patterns. Patterns and adjacent identifier-like strings (instances) form a bipartite graph that is
scored iteratively: a pattern's confidence is the fraction of its distinct uses across the corpus that are adjacent
to a known identifier, and an instance is scored by its highest-confidence pattern. For example, "call me on" can
identify a number in a format that no seed rule covers, and that number can in turn support a new pattern.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    every,
    explode,
    expr,
    flatten,
    forall,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    posexplode,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from signalsift.cluster import checkpoint
from signalsift.llm.arrays import partition_point, let, prefix_scan, array_sum
from signalsift.llm.frames import (
    with_column_once,
    named,
    row_key,
    sanitize_text,
    select_with_results,
)
from signalsift.llm.spans import (
    SpanRule,
    byte_substring,
    find_spans,
    empty_spans,
    replace_spans,
)
from signalsift.operators.joins import (
    SizedTable,
    lookup,
    checkpoint_and_measure,
    make_unique_column_name,
)

REDACTION_MARKER = "[PERSONAL]"
CONTEXT_BYTES = 96
_NON_LETTER_PATTERN = r"\P{L}+"
_PATTERN_KINDS = [(side, size) for side in ("before", "after") for size in (1, 2)]


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(match: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (1 + position % 2)
        return when(value > 9, value - 9).otherwise(value)

    checksum = array_sum(
        transform(split(reverse(_extract_digits(match)), ""), luhn_term)
    )
    return length(_extract_digits(match)).between(14, 19) & (checksum % 10 == 0)


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on long alphanumeric runs.
SEED_RULES = (
    SpanRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        signs=("@",),
    ),
    SpanRule("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    SpanRule("card", r"[0-9](?:[\x20-]?[0-9]){13,}+", _is_card),
    SpanRule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: length(_extract_digits(match)).between(10, 15),
        ("+",),
    ),
)

# Candidate identifiers: digit groups, obfuscated email addresses, and tokens containing a digit, @ or _.
CANDIDATE_RULE = SpanRule(
    "identifier",
    r"(?<![\w@./-])(?:"
    r"[+(]?[0-9]++\)?(?:[ ./-]\(?[0-9]++\)?)++(?![\w@])"
    r"|[\w.-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++"
    r"|(?=[A-Za-z./-]*+[0-9@_])[\w@]++(?:[./-][\w@]++)*+)",
    lambda match: (length(match) >= 6) & match.rlike(r"[0-9@_\[(]"),
)


class BootstrapConfig(NamedTuple):
    """Settings for pattern bootstrapping.

    A pattern is accepted if it has at least ``min_support`` distinct known identifiers and a confidence of at least
    ``min_confidence``. Its instances score that confidence times ``decay``, so scores fall with each hop from the seeds.
    """

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.4
    decay: float = 0.9


def _tokenise(text: Column) -> Column:
    return array_remove(split(lower(text), _NON_LETTER_PATTERN), "")


def _extract_patterns(text_bytes: Column, span: Column) -> Column:
    """Return the unigram and bigram on each side of a span as ``(side, phrase)`` structs."""
    start, end = span["byte_start"], span["byte_end"]
    context_words = struct(
        _tokenise(
            make_valid_utf8(
                byte_substring(
                    text_bytes, greatest(start - CONTEXT_BYTES, lit(0)), start
                )
            )
        ).alias("before"),
        _tokenise(
            make_valid_utf8(byte_substring(text_bytes, end, end + CONTEXT_BYTES))
        ).alias("after"),
    )

    def build_pattern(words: Column, side: str, size: int) -> Column:
        phrase = array_join(F.slice(words, -size if side == "before" else 1, size), " ")
        return when(
            F.size(words) >= size,
            struct(lit(side).alias("side"), phrase.alias("phrase")),
        )

    patterns = let(
        context_words,
        lambda words: array(
            *(build_pattern(words[side], side, size) for side, size in _PATTERN_KINDS)
        ),
    )
    return F.filter(patterns, lambda pattern: pattern.isNotNull())


def _context_hash(words: Column, side: str, boundary: Column) -> Column:
    """Hash the two words following a "before" phrase or preceding an "after" phrase, at word offset ``boundary``."""
    return xxhash64(
        *(
            get(words, boundary + offset)
            for offset in ((0, 1) if side == "before" else (-1, -2))
        )
    )


def _build_word_index(text_bytes: Column, spans: Column) -> Column:
    """Return a text's ``words``, sorted span boundary byte offsets (``cuts``) and cumulative word ``counts`` at each."""

    def build_index(boundaries: Column) -> Column:
        def tokenise_segment(end: Column, i: Column) -> Column:
            return _tokenise(
                byte_substring(
                    text_bytes, coalesce(get(boundaries, i - 1), lit(0)), end
                )
            )

        def merge_segments(segments: Column) -> Column:
            counts = prefix_scan(
                transform(segments, lambda segment: F.size(segment)), lambda a, b: a + b
            )
            return struct(
                flatten(segments).alias("words"),
                boundaries.alias("cuts"),
                counts.alias("counts"),
            )

        return let(transform(boundaries, tokenise_segment), merge_segments)

    offsets = concat(spans["byte_start"], spans["byte_end"], array(length(text_bytes)))
    return when(F.size(spans) > 0, let(sort_array(offsets), build_index))


def _span_contexts(word_index: Column, span: Column) -> Column:
    """Return the context hashes of the phrases ``before`` and ``after`` a span."""

    def hash_context_at(side: str, byte_offset: Column) -> Column:
        word_offset = get(
            word_index["counts"],
            partition_point(
                word_index["cuts"], lambda boundary: boundary < byte_offset
            ),
        )
        return let(
            word_offset,
            lambda position: _context_hash(word_index["words"], side, position),
        ).alias(side)

    return struct(
        hash_context_at("before", span["byte_start"]),
        hash_context_at("after", span["byte_end"]),
    )


def _find_seeds_and_candidates(text: Column) -> Column:
    """Return the seed spans of a text and the candidate spans that do not overlap a seed."""

    def has_no_overlap(candidate: Column, seeds: Column, max_ends: Column) -> Column:
        num_preceding = partition_point(
            seeds, lambda seed: seed["start"] < candidate["end"]
        )
        return coalesce(get(max_ends, num_preceding - 1), lit(0)) <= candidate["start"]

    def append_candidates(seeds: Column) -> Column:
        candidates = find_spans(text, [CANDIDATE_RULE], len(SEED_RULES))
        max_ends = prefix_scan(seeds["end"], greatest)
        return concat(
            seeds,
            let(
                max_ends,
                lambda ends: F.filter(
                    candidates, lambda span: has_no_overlap(span, seeds, ends)
                ),
            ),
        )

    return when(
        text.rlike(r"[0-9@_\[(]"), let(find_spans(text, SEED_RULES), append_candidates)
    )


def _extract_mentions(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return one row per seed or candidate. Matches are hashed to keep raw identifiers out of checkpoints."""

    def build_mention(text_bytes: Column, word_index: Column, span: Column) -> Column:
        instance = xxhash64(
            lower(byte_substring(text_bytes, span["byte_start"], span["byte_end"]))
        )
        is_seed = span["kind"] != CANDIDATE_RULE.kind
        fields = {
            "span": span,
            "instance": instance,
            "seed": is_seed,
            "patterns": _extract_patterns(text_bytes, span),
        }
        return struct(
            *(value.alias(name) for name, value in fields.items()),
            _span_contexts(word_index, span).alias("faced")
        )

    def find_mentions(text: Column) -> Column:
        def build_mentions(text_bytes: Column, spans: Column) -> Column:
            return let(
                _build_word_index(text_bytes, spans),
                lambda index: transform(
                    spans, lambda s: build_mention(text_bytes, index, s)
                ),
            )

        spans = _find_seeds_and_candidates(text)
        return let(
            text.cast("binary"),
            lambda text_bytes: let(
                spans, lambda matches: build_mentions(text_bytes, matches)
            ),
        )

    doc_mentions = struct(
        row_key(id_col, text_col).alias("row"),
        let(sanitize_text(text_col), find_mentions).alias("mentions"),
    )
    return checkpoint(
        docs.select(inline(array(doc_mentions))).select("row", inline("mentions"))
    )


def _extract_pattern_contexts(docs: DataFrame, text_col: str) -> DataFrame:
    """Return ``key, context`` for both sides of every unigram and bigram in the corpus. ``key`` is the pattern hash."""

    def build_occurrence(side: str, size: int) -> Column:
        position = col("place")
        phrase = (
            col("word")
            if size == 1
            else concat("word", lit(" "), get("words", position + 1))
        )
        context = _context_hash(
            col("words"), side, position + size if side == "before" else position
        )
        return struct(
            xxhash64(lit(side), phrase).alias("key"), context.alias("context")
        )

    tokenised = with_column_once(
        docs.select(sanitize_text(text_col).alias("text")),
        "words",
        _tokenise(col("text")),
    )
    exploded = tokenised.select("words", posexplode("words").alias("place", "word"))
    return exploded.select(
        inline(array(*(build_occurrence(side, size) for side, size in _PATTERN_KINDS)))
    )


def _prune_patterns(
    patterns: DataFrame, occurrences: DataFrame, min_confidence: float
) -> DataFrame:
    """Drop patterns with too many distinct contexts to reach ``min_confidence``, regardless of instance scores.

    Each context sets one bit in its pattern's bitmap, so the bit count is a lower bound on the distinct contexts.
    This prunes common words without shuffling their contexts and does not affect the result.
    """
    bits = bit_or(expr("shiftleft(1L, int(shiftrightunsigned(context, 58)))")).alias(
        "bits"
    )
    min_misses = greatest(col("least_contexts") - col("filled"), lit(0))
    confidence_upper_bound = F.round(
        col("instances") / (col("instances") + min_misses + 1), 9
    )

    def filter_by_bound(candidates: DataFrame, bitmaps: DataFrame) -> DataFrame:
        bit_counts = bitmaps.groupBy("key").agg(
            F.sum(bit_count("bits")).alias("least_contexts")
        )
        joined = candidates.join(bit_counts.hint("merge"), "key")
        return checkpoint(
            joined.filter(confidence_upper_bound >= min_confidence).drop(
                "least_contexts"
            )
        )

    def compute_bitmap_sizes(candidates: DataFrame) -> SizedTable:
        return checkpoint_and_measure(
            candidates.select(
                "key", ceil((col("instances") + col("filled")) / 8).alias("longs")
            )
        )

    bitmap_sizes = compute_bitmap_sizes(patterns)
    if not bitmap_sizes.is_small:
        # Prefilter with one 64-bit bitmap per phrase: it needs no join and suffices for the many low-support patterns.
        patterns = filter_by_bound(patterns, occurrences.groupBy("key").agg(bits))
        bitmap_sizes = compute_bitmap_sizes(patterns)
    sized_occurrences = lookup(
        occurrences, bitmap_sizes, "key", col("context"), "inner"
    )
    return filter_by_bound(
        patterns, sized_occurrences.groupBy("key", pmod("context", "longs")).agg(bits)
    )


def _build_pattern_graph(
    docs: DataFrame, text_col: str, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return ``pattern, instance, trials`` edges for the patterns that could meet the acceptance thresholds.

    ``trials`` counts a pattern's distinct instances plus its misses: the distinct contexts in which it is never
    adjacent to an instance. Duplicate documents or passages therefore do not affect its confidence.
    """
    side = col("pattern.side")
    phrase = col("pattern.phrase")
    context = when(side == "before", col("faced.before")).otherwise(col("faced.after"))
    edges = checkpoint(
        mentions.select("instance", "faced", explode("patterns").alias("pattern"))
        .select(
            xxhash64(side, phrase).alias("key"),
            "pattern",
            "instance",
            context.alias("context"),
        )
        .distinct()
    )
    patterns = checkpoint(
        edges.groupBy("key")
        .agg(
            count_distinct("instance").alias("instances"),
            count_distinct("context").alias("filled"),
        )
        .filter(col("instances") >= config.min_support)
    )
    occurrences = _extract_pattern_contexts(docs, text_col)
    patterns = _prune_patterns(patterns, occurrences, config.min_confidence)
    misses = (
        lookup(occurrences, patterns.select("key"), "key", col("context"), "inner")
        .select("key", "context", lit(True).alias("missed"))
        .union(edges.select("key", "context", lit(False)))
        .groupBy("key", "context")
        .agg(every("missed").alias("missed"))
        .groupBy("key")
        .agg(count_if("missed").alias("misses"))
    )
    trial_counts = patterns.join(misses, "key").select(
        "key", (col("instances") + col("misses")).alias("trials")
    )
    return lookup(
        edges.drop("context").distinct(), trial_counts, "key", col("instance"), "inner"
    ).drop("key")


def _bootstrap(
    graph: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> tuple[DataFrame, SizedTable]:
    """Alternately score patterns and instances. Return accepted patterns and known instances with ``belief`` scores."""
    if config.iterations < 1:
        raise ValueError("bootstrapping takes at least one iteration")
    seeds = mentions.filter("seed").select("instance", lit(1.0).alias("belief"))
    known_instances = checkpoint_and_measure(seeds.distinct())
    for _ in range(config.iterations):
        accepted_patterns = checkpoint_and_measure(
            lookup(graph, known_instances, "instance", col("pattern"), "inner")
            .groupBy("pattern")
            .agg(
                count("*").alias("support"),
                F.round(F.sum("belief") / (F.max("trials") + 1), 9).alias("confidence"),
            )
            .filter(
                (col("support") >= config.min_support)
                & (col("confidence") >= config.min_confidence)
            )
        )
        if accepted_patterns.rows.isEmpty():
            break
        matched_edges = lookup(
            graph, accepted_patterns, "pattern", col("instance"), "inner"
        )
        scores = seeds.union(
            matched_edges.select("instance", col("confidence") * config.decay)
        )
        known_instances = checkpoint_and_measure(
            scores.groupBy("instance").agg(F.max("belief").alias("belief"))
        )
    return accepted_patterns.rows, known_instances


def learn_patterns(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Learn the patterns used by ``find_personal_data`` and return their ``side, phrase, support, confidence``."""
    mentions = _extract_mentions(docs, id_col, text_col)
    accepted_patterns, _ = _bootstrap(
        _build_pattern_graph(docs, text_col, mentions, config), mentions, config
    )
    return accepted_patterns.select("pattern.*", "support", "confidence")


def _with_spans(
    docs: DataFrame,
    output_col: str,
    config: BootstrapConfig,
    id_col: str,
    text_col: str,
) -> DataFrame:
    mentions = _extract_mentions(docs, id_col, text_col)
    _, known_instances = _bootstrap(
        _build_pattern_graph(docs, text_col, mentions, config), mentions, config
    )
    key_col = make_unique_column_name(docs, "key")
    learned_col = make_unique_column_name(docs, "learned")
    learned_spans = (
        lookup(
            mentions.filter(~col("seed")),
            known_instances,
            "instance",
            col("row"),
            "inner",
        )
        .groupBy(col("row").alias(key_col))
        .agg(collect_set("span").alias(learned_col))
    )
    seeds = let(sanitize_text(text_col), lambda text: find_spans(text, SEED_RULES))
    # Find seeds before the join so the text column is only shuffled if the caller uses it downstream.
    joined = lookup(
        docs.withColumns({key_col: row_key(id_col, text_col), output_col: seeds}),
        learned_spans,
        key_col,
    )
    spans = sort_array(concat(output_col, coalesce(learned_col, empty_spans())))
    return with_column_once(joined, output_col, spans).drop(key_col, learned_col)


def find_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add or replace a ``spans`` column containing all seeds and every mention of a learned ``identifier``.

    An identifier learned from one document is also detected where it appears without a context pattern. Every row is
    returned once, even with a null or duplicate id, and identical texts get identical spans. Null or empty text has
    no spans, and empty input returns no rows.
    """
    spans_col = make_unique_column_name(docs, "spans")
    return select_with_results(
        _with_spans(docs, spans_col, config, id_col, text_col),
        docs,
        {"spans": col(spans_col)},
    )


def redact_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    marker: str = REDACTION_MARKER,
) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with ``marker``, preserving rows, columns and null texts."""
    spans_col = make_unique_column_name(docs, "spans")
    annotated = _with_spans(docs, spans_col, config, id_col, text_col)
    return annotated.withColumn(
        text_col, replace_spans(named(text_col), col(spans_col), marker)
    ).drop(spans_col)
