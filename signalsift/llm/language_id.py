"""Language identification that combines a document's text, declared language and source host.

    P(language | all)  ~  P(text | language) * P(declared | language) * P(language | host)

The last two factors are estimated from the corpus by aggregating the text model's soft votes. A host's prior is
smoothed towards its domain's, the domain's towards its TLD's, and the TLD's towards the corpus prior, so small hosts
benefit from related ones. The text likelihood dominates for long texts, and the metadata for short or mixed ones.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    exp,
    get,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    substring_index,
    to_json,
    transform,
    when,
    zip_with,
)

from signalsift.cluster import checkpoint
from signalsift.functions.literals import typed_literal
from signalsift.llm.arrays import let, array_sum
from signalsift.llm.frames import (
    with_column_once,
    named,
    sanitize_text,
    select_with_results,
)
from signalsift.llm.language_model import (
    UNKNOWN_LANGUAGE,
    TextModel,
    fit_text_model,
    score_languages,
)
from signalsift.operators.joins import lookup, make_unique_column_name

# Weight of the parent level in each prior, in votes.
PARENT_PRIOR_WEIGHT = 2.0
# Pseudocount for a country-code TLD's main language, and for a declared language being correct.
EXPECTED_VOTES = 4.0
# Floor on each prior, as a fraction of the uniform prior, so strong text evidence can always override the metadata.
DOUBT = 0.01

# Country-code TLDs, keyed by the language that most of their sites use.
COUNTRY_SUFFIXES = {
    "ar": ("ae", "eg", "sa"),
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}


def markup_language(html: Column) -> Column:
    """Extract the language from the ``html`` tag, falling back to the content-language ``meta`` tag and then null."""
    patterns = (
        r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([\w-]+)""",
        r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([\w-]+)""",
    )
    return coalesce(
        *(nullif(regexp_extract(html, pattern, 1), lit("")) for pattern in patterns)
    )


def _primary_language_subtag(declared: Column) -> Column:
    """Extract the primary subtag, such as ``en`` from ``EN-us``. Return null if the value names no language."""
    tag = regexp_extract(lower(declared), r"^\s*([a-z]{2,16})(?![a-z])", 1)
    return when(~tag.isin("", UNKNOWN_LANGUAGE), tag)


def _extract_host(address: Column) -> Column:
    pattern = r"^\s*(?:(?:[a-z][a-z0-9+.-]*+:)?//)?(?:[^/?#@]*+@)?([^/?#:\s]*+)"
    return coalesce(regexp_extract(lower(address), pattern, 1), lit(""))


def _extract_domain(host: Column) -> Column:
    is_second_level = host.rlike(r"\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}$")
    return when(is_second_level, substring_index(host, ".", -3)).otherwise(
        substring_index(host, ".", -2)
    )


def _normalise_votes(votes: Column) -> Column:
    return let(
        array_sum(votes), lambda total: transform(votes, lambda vote: vote / total)
    )


def _text_votes(evidence: Column) -> Column:
    return _normalise_votes(
        transform(evidence["log_likelihoods"], lambda value: exp(value))
    )


def _sum_votes(
    df: DataFrame, keys: list[str], votes: Column, n_languages: int
) -> DataFrame:
    """Sum the ``votes`` arrays element-wise, grouped by ``keys``."""
    sums = array(*(F.sum(col("votes")[i]) for i in range(n_languages)))
    return with_column_once(df, "votes", votes).groupBy(*keys).agg(sums.alias("votes"))


def _leave_one_out_prior(
    group_votes: Column, own_vote: Column, parent_prior: Column
) -> Column:
    """Smooth the group's votes with the parent prior, excluding the member's own vote to avoid double counting."""
    other_votes = zip_with(
        group_votes, own_vote, lambda total, own: greatest(total - own, lit(0.0))
    )
    return _normalise_votes(
        zip_with(
            other_votes,
            parent_prior,
            lambda vote, prob: vote + PARENT_PRIOR_WEIGHT * prob,
        )
    )


def _compute_host_priors(
    vote_totals: DataFrame, languages: list[str], corpus_prior: list[float]
) -> DataFrame:
    """Return ``host, votes, parent``. Regardless of size, a host has one vote in its domain and a domain in its TLD."""
    n_languages = len(languages)
    hosts = _sum_votes(vote_totals, ["host"], col("votes"), n_languages).withColumn(
        "domain", _extract_domain(col("host"))
    )
    domains = _sum_votes(hosts, ["domain"], _normalise_votes(col("votes")), n_languages)
    domains = checkpoint(
        domains.withColumn("suffix", regexp_extract("domain", r"\.([a-z][^.]*)$", 1))
    )
    suffixes = _sum_votes(
        domains, ["suffix"], _normalise_votes(col("votes")), n_languages
    ).toDF("suffix", "suffix_votes")

    country_priors = {
        suffix: [
            prob + EXPECTED_VOTES / PARENT_PRIOR_WEIGHT * (name == main_language)
            for name, prob in zip(languages, corpus_prior)
        ]
        for main_language, country_suffixes in COUNTRY_SUFFIXES.items()
        for suffix in country_suffixes
    }
    country_prior = typed_literal(country_priors, "map<string,array<double>>")[
        col("suffix")
    ]
    base_prior = coalesce(country_prior, typed_literal(corpus_prior, "array<double>"))
    own_vote = _normalise_votes(col("votes"))
    domains = lookup(domains, suffixes, "suffix", col("domain")).select(
        "domain",
        col("votes").alias("domain_votes"),
        _leave_one_out_prior(col("suffix_votes"), own_vote, base_prior).alias("prior"),
    )
    return lookup(hosts, domains, "domain", col("host")).select(
        "host",
        "votes",
        _leave_one_out_prior(col("domain_votes"), own_vote, col("prior")).alias(
            "parent"
        ),
    )


def _estimate_declaration_probs(
    votes: dict[str | None, list[float]], languages: list[str]
) -> dict[str, list[float]]:
    """Estimate P(declared | language) for every language, keyed by declared tag."""
    zero_votes = [0.0] * len(languages)
    counts = {
        tag: [
            1 + EXPECTED_VOTES * (name == tag) + vote
            for name, vote in zip(languages, votes.get(tag, zero_votes))
        ]
        for tag in languages[:-1]
    }
    totals = [sum(column) for column in zip(*counts.values())]
    return {
        tag: [count / total for count, total in zip(row, totals)]
        for tag, row in counts.items()
    }


def identify_languages(
    docs: DataFrame,
    text_col: str = "text",
    declared_col: str | None = "lang",
    address_col: str | None = "source",
    model: TextModel | None = None,
    wanted: Collection[str] | None = None,
    min_confidence: float = 0.5,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add or overwrite ``language``, its posterior ``confidence``, ``text_language`` and ``kept``.

    ``declared_col`` holds a tag such as ``en-US``; use ``markup_language`` for HTML. ``address_col`` holds a URL or
    hostname. Either may be null or omitted, which provides no evidence; rows without an address count as one host.
    If ``model`` is not given, ``fit_text_model`` trains one on the declared languages, so only languages declared by
    some row can be predicted. ``text_language`` is the prediction from the text alone.

    ``kept`` is true if the language is known, is in ``wanted`` (if given) and meets ``min_confidence``. Null text
    and text without letters are labelled ``und`` with confidence 0 and rejected. Text unlike all known languages is
    also ``und`` and rejected, unless the model has no known languages. Ties are broken alphabetically. Ids do not
    affect the result, duplicate rows get identical results, and empty input returns no rows.

    By default, texts are scored twice, for the priors and for the predictions, to avoid materialising them. If only
    a few input columns are needed, list them in ``keep`` to checkpoint them with the scores: each text is then
    scored once, and no text is shuffled in the join with the host priors.
    """
    declared, address = (
        (named(name) if name else lit(None)).cast("string")
        for name in (declared_col, address_col)
    )
    text = sanitize_text(text_col)
    declared = _primary_language_subtag(declared)
    model = model or fit_text_model(
        docs.select(text.alias("text"), declared.alias("language"))
    )
    languages = model.languages
    n_languages = len(model.languages)
    temp_names = ("evidence", "host", "tag", "site", "fused")
    evidence_col, host_col, tag_col, site_col, posterior_col = (
        make_unique_column_name(docs, name) for name in temp_names
    )
    annotated = docs.withColumns(
        {
            host_col: _extract_host(address),
            tag_col: when(declared.isin(languages), declared),
        }
    )

    def with_evidence(df: DataFrame) -> DataFrame:
        if evidence_col in df.columns:
            return df
        return with_column_once(
            df, evidence_col, score_languages(docs.sparkSession, model, text)
        )

    if keep is None:
        # Salt on integer columns such as ids when available, so that a salted join need not read the text twice.
        integer_cols = [
            named(name) for name, dtype in docs.dtypes if dtype in ("int", "bigint")
        ]
        passthrough = docs
        salt = struct(address, *integer_cols) if integer_cols else text
    else:
        passthrough = docs.select(*map(named, keep))
        salt = to_json(struct(*map(named, keep), evidence_col))
        annotated = checkpoint(
            with_evidence(annotated).select(
                *map(named, keep), host_col, tag_col, evidence_col
            )
        )

    has_letters = col(evidence_col)["n_letters"] > 0
    text_scores = (
        with_evidence(annotated)
        .filter(has_letters)
        .select(host_col, tag_col, evidence_col)
        .toDF("host", "declared", "evidence")
    )
    vote_totals = checkpoint(
        _sum_votes(
            text_scores, ["host", "declared"], _text_votes(col("evidence")), n_languages
        )
    )
    votes_by_tag = dict(
        _sum_votes(vote_totals, ["declared"], col("votes"), n_languages).collect()
    )
    corpus_votes = [
        sum(column) for column in zip([1.0] * n_languages, *votes_by_tag.values())
    ]
    corpus_prior = [vote / sum(corpus_votes) for vote in corpus_votes]

    host_priors = (
        _compute_host_priors(vote_totals, languages, corpus_prior)
        .select("host", struct("votes", "parent"))
        .toDF(host_col, site_col)
    )
    joined = with_evidence(lookup(annotated, host_priors, host_col, salt))
    text_probs = _text_votes(col(evidence_col))
    host_probs = _leave_one_out_prior(
        col(site_col)["votes"], text_probs, col(site_col)["parent"]
    )
    probs_by_tag = typed_literal(
        _estimate_declaration_probs(votes_by_tag, languages),
        "map<string,array<double>>",
    )
    declared_probs = coalesce(
        probs_by_tag[col(tag_col)], array_repeat(lit(1.0), n_languages)
    )
    metadata_prior = zip_with(
        host_probs,
        declared_probs,
        lambda a, b: (a + DOUBT / n_languages) * (b + DOUBT / n_languages),
    )
    unnormalised_posterior = zip_with(
        text_probs, metadata_prior, lambda likelihood, prior: likelihood * prior
    )
    scored = with_column_once(
        joined, posterior_col, when(has_letters, unnormalised_posterior)
    )

    def predict_language(scores: Column) -> Column:
        best_index = array_position(scores, array_max(scores)).cast("int") - 1
        return when(
            has_letters, get(typed_literal(languages, "array<string>"), best_index)
        ).otherwise(UNKNOWN_LANGUAGE)

    language = predict_language(col(posterior_col))
    confidence = F.round(
        coalesce(array_max(posterior_col) / array_sum(col(posterior_col)), lit(0.0)), 9
    )
    allowed_languages = (
        (languages[:-1] or [UNKNOWN_LANGUAGE]) if wanted is None else list(wanted)
    )
    results = {
        "language": language,
        "confidence": confidence,
        "text_language": predict_language(col(evidence_col)["log_likelihoods"]),
        "kept": has_letters
        & language.isin(allowed_languages)
        & (confidence >= min_confidence),
    }
    return select_with_results(scored, passthrough, results)
