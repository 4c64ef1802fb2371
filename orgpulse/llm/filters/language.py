"""Bayesian language identification that combines a document's text with its metadata.

The posterior probability of a language is proportional to:

    P(text | language) * P(declared | language) * P(language | host)

The text likelihood comes from a trigram model. The other factors are estimated from the corpus by
summing the text-only probabilities per group. The prior is smoothed hierarchically (host, domain,
TLD, corpus), so a host with few pages backs off to the broader levels. A declared language is
weighted by how reliable that declaration is across the corpus. All sums are leave-one-out, so a
row's text is not counted twice.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    exp,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from orgpulse.llm.filters.trigrams import TrigramModel, primary_language
from orgpulse.llm.tasks import map_values, matrix_to_list_array, sanitize_text
from orgpulse.operators.skew import join_broadcast_or_salted
from orgpulse.sinks.scratch import materialize, scratch_scope

UNDETERMINED = "und"

# Country-code TLDs with one dominant language. These hints only matter for TLDs with few pages.
_TLDS_BY_LANGUAGE = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}
# The pseudo-count given to the parent level, the weight of a hint before any corpus evidence,
# and the probability mass of each prior that is spread uniformly over all languages.
_SMOOTHING_ROWS = 5.0
_HINT_TRUST = 0.8
_DOUBT = 0.01

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*+://)?(?:[^/?#@]*+@)?([^/?#:]*[^/?#:.])"
_TLD_PATTERN = r"\.([a-z]{2,3})$"
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.]+)?)$"
)
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([a-z_-]+)"""
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
)
_CONTEXT_COLUMNS = ("declared", "suffix", "domain", "host")


def extract_page_signals(pages: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, visible ``text``, ``declared`` language and ``address``."""
    return pages.select(
        "page_id",
        regexp_replace("html", _MARKUP_PATTERN, " ").alias("text"),
        regexp_extract("html", _HTML_LANG_PATTERN, 1).alias("declared"),
        col("url").alias("address"),
    )


def extract_document_signals(docs: DataFrame) -> DataFrame:
    """Return signals for plain documents, with a null ``declared`` and ``source`` as the host."""
    declared = lit(None).cast("string").alias("declared")
    return docs.select("doc_id", "text", declared, col("source").alias("address"))


def identify_languages(
    signals_df: DataFrame,
    model: TrigramModel,
    ids: Sequence[str] = ("doc_id",),
    wanted: Collection[str] | None = None,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return each row's ``ids``, predicted ``language``, ``confidence`` and ``kept`` flag.

    ``signals_df`` holds the full ``text``, a ``declared`` language tag and an ``address`` (a URL or
    host). Null values contribute no evidence, and other columns are ignored. Text that fits no
    language better than random letters, including empty text, is ``UNDETERMINED`` with confidence
    0. Ties are broken alphabetically. ``kept`` is true if the language is in ``wanted`` (by default,
    all of the model's languages) and the confidence is at least ``min_confidence``. Duplicate rows
    are each classified, and empty input produces an empty result.
    """
    broadcast_model = signals_df.sparkSession.sparkContext.broadcast(model)
    with scratch_scope() as keep_result:
        scored_df = map_values(
            _with_context(signals_df, ids, model.languages),
            sanitize_text(),
            lambda texts: [
                matrix_to_list_array(broadcast_model.value.log_likelihoods(texts))
            ],
            "logs array<double>",
            ["ids", *_CONTEXT_COLUMNS],
        )
        max_score = array_max("logs")
        text_probs = when(
            max_score > 0,
            _normalize(transform("logs", lambda score: exp(score - max_score))),
        )
        text_probs_df = materialize(
            scored_df.select("ids", *_CONTEXT_COLUMNS, text_probs.alias("own"))
        )

        max_posterior = array_max("posterior")
        language_codes = lit(list(model.languages)).cast("array<string>")
        language = get(
            language_codes, array_position("posterior", max_posterior).cast("int") - 1
        )
        predictions_df = _with_posterior(text_probs_df, model.languages).select(
            "ids.*",
            coalesce(language, lit(UNDETERMINED)).alias("language"),
            F.round(coalesce(max_posterior, lit(0.0)), 9).alias("confidence"),
        )
        is_wanted = col("language").isin(
            list(model.languages if wanted is None else wanted)
        )
        return keep_result(
            predictions_df.withColumn(
                "kept", is_wanted & (col("confidence") >= min_confidence)
            )
        )


def _with_context(
    signals_df: DataFrame, ids: Sequence[str], languages: Sequence[str]
) -> DataFrame:
    """Derive each row's grouping keys, using an empty string for unknown values."""
    declared = primary_language(col("declared"))
    return signals_df.select(
        struct(*ids).alias("ids"),
        "text",
        when(declared.isin(list(languages)), declared).otherwise("").alias("declared"),
        regexp_extract(lower(trim(sanitize_text("address"))), _HOST_PATTERN, 1).alias(
            "host"
        ),
    ).withColumns(
        {
            "suffix": regexp_extract("host", _TLD_PATTERN, 1),
            "domain": regexp_extract("host", _DOMAIN_PATTERN, 1),
        }
    )


def _with_posterior(df: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Add a ``posterior`` column, given each row's text-only probabilities in ``own``."""
    if not languages:
        return df.withColumn("posterior", col("own"))
    prob_sums = array(*(F.sum(col("own")[i]) for i in range(len(languages))))
    context_sums_df = materialize(
        df.groupBy(*_CONTEXT_COLUMNS).agg(prob_sums.alias("own"))
    )

    def sum_probs_by(level: str) -> DataFrame:
        return (
            context_sums_df.filter(col(level) != "")
            .groupBy(level)
            .agg(prob_sums.alias(f"{level}_sums"))
        )

    # Hosts and domains are skewed keys of unbounded cardinality. The other join keys have at most
    # three letters, so their aggregates are small enough to broadcast.
    host_sums_df = (
        context_sums_df.select("host", "domain")
        .distinct()
        .join(sum_probs_by("host"), "host")
    )
    host_sums_df = materialize(
        join_broadcast_or_salted(
            host_sums_df, sum_probs_by("domain"), ["domain"], ["host"], "left"
        )
    )
    df = (
        join_broadcast_or_salted(
            df, host_sums_df.drop("domain"), ["host"], ["ids"], "left"
        )
        .join(broadcast(sum_probs_by("suffix")), "suffix", "left")
        .join(broadcast(sum_probs_by("declared")), "declared", "left")
        .withColumn(
            "corpus_sums",
            lit([total or 0.0 for total in context_sums_df.agg(prob_sums).first()[0]]),
        )
    )
    uniform = lit([1 / len(languages)] * len(languages))
    tld_hints = [
        col("suffix").isin(list(_TLDS_BY_LANGUAGE.get(lang, ()))) for lang in languages
    ]
    declared_hints = [col("declared") == lang for lang in languages]
    return (
        df.withColumn(
            "overall", _blend(_smoothed_prior("corpus", uniform), uniform, _DOUBT)
        )
        .withColumn("prior", _smoothed_prior("suffix", _prior_from_hints(tld_hints)))
        .withColumn("prior", _smoothed_prior("domain", col("prior")))
        .withColumn(
            "prior", _blend(_smoothed_prior("host", col("prior")), uniform, _DOUBT)
        )
        .withColumn(
            "given", _smoothed_prior("declared", _prior_from_hints(declared_hints))
        )
        .withColumn("given", _blend(col("given"), col("overall"), _DOUBT))
        .withColumn(
            "support",
            zip_with(
                "given", "overall", lambda conditional, marginal: conditional / marginal
            ),
        )
        .withColumn(
            "posterior",
            _elementwise_product(
                col("own"), _elementwise_product(col("support"), col("prior"))
            ),
        )
        .withColumn("posterior", _normalize(col("posterior")))
    )


def _smoothed_prior(level: str, parent_prior: Column) -> Column:
    """Return the group's leave-one-out language distribution, smoothed towards ``parent_prior``."""
    counts = zip_with(
        f"{level}_sums", "own", lambda total, row_prob: F.abs(total - row_prob)
    )
    counts = coalesce(counts, transform("own", lambda _: lit(0.0)))
    total_weight = _array_sum(counts) + _SMOOTHING_ROWS
    return zip_with(
        counts,
        parent_prior,
        lambda count, prob: (count + _SMOOTHING_ROWS * prob) / total_weight,
    )


def _prior_from_hints(hints: Sequence[Column]) -> Column:
    """Return the corpus-wide distribution, shifted towards the hinted language if there is one."""
    one_hot = array(*hints).cast("array<double>")
    return _blend(col("overall"), one_hot, array_max(one_hot) * _HINT_TRUST)


def _blend(base_probs: Column, other_probs: Column, weight: Column | float) -> Column:
    return zip_with(base_probs, other_probs, lambda p, q: p * (1 - weight) + q * weight)


def _elementwise_product(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a * b)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normalize(values: Column) -> Column:
    totals = array_repeat(_array_sum(values), size(values))
    return zip_with(values, totals, lambda value, total: value / total)
