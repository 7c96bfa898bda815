"""Document quality scoring from text and site, using hierarchical empirical Bayes.

For each fault type, a host's rate has a prior centred on the corpus rate, a path's rate has a
prior centred on its host's rate, and a document has the fault at its path's rate. The prior
strengths are estimated from the corpus by the method of moments. Sites with few documents shrink
toward their parent's rate, while estimates for large sites are dominated by their own data.

A document's posterior odds are its path's leave-one-out odds multiplied by the classifier's
likelihood ratio for its text (see ``text_classifier``).
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.documents import KEY_TYPE, document_key, text_bytes
from orderloom.llm.execution import map_rows, workspace
from orderloom.llm.text_classifier import TextClassifier, train_text_classifier
from orderloom.operators.joins import lookup_join, with_group_aggregates
from orderloom.sources.scratch import stage

_MIN_RATE = 1e-6
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 1.0, 1e6


def parse_url_site(url: Column) -> tuple[Column, Column]:
    """Extract a URL's host and first path directory, or nulls if it cannot be parsed."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def train_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> TextClassifier:
    """Train a classifier from ``labels``, which has ``doc_id`` and one boolean column per fault.

    At most ``max_examples`` labelled documents are sampled by a hash of their id. Null labels are
    ignored. Examples are deduplicated by text, and a label is positive if any duplicate's is.
    """
    faults = [name for name in labels.columns if name != "doc_id"]
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(F.array(*[F.bool_or(fault) for fault in faults]).alias("labels"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    merged_labels = F.array(
        *[F.bool_or(F.col("labels")[i]) for i in range(len(faults))]
    )
    with workspace(docs.sparkSession, "examples") as scratch:
        texts = docs.select("doc_id", text_bytes().alias("text"))
        labelled = texts.join(F.broadcast(sampled_labels), "doc_id")
        deduplicated = labelled.groupBy("doc_id", "labels").agg(
            F.min("text").alias("text")
        )
        examples = scratch.stage(
            deduplicated.groupBy("text").agg(merged_labels.alias("labels"))
        )
        return train_text_classifier(examples, faults)


def score_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    min_score: float = 0.5,
) -> DataFrame:
    """Return each row's ``score`` (the posterior probability of no faults) and ``kept`` flag.

    Each fault also gets a posterior column, ``p_<fault>``, and a prior column, ``site_<fault>``.
    Null hosts are grouped as one host, and null paths within a host as one path. Texts without
    words are never kept. Texts are never truncated, and the ``min_score`` threshold is inclusive.
    Duplicate rows get identical results, other columns are ignored, and empty input returns no
    rows.
    """
    scored = _score_documents(docs, classifier, host, path, min_score)
    return scored.select("key.doc_id", *scored.columns[1:])


def drop_low_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept, preserving all columns."""
    rejected_keys = (
        _score_documents(docs, classifier, host, path, min_score)
        .filter("NOT kept")
        .select("key")
    )
    keyed = docs.select(
        document_key(host, path).alias("key"), F.struct("*").alias("row")
    )
    return lookup_join(keyed, rejected_keys.distinct(), "key", "left_anti").select(
        "row.*"
    )


def _score_documents(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    min_score: float,
) -> DataFrame:
    def classify(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *metadata, text in rows:
            yield *metadata, bool(text.strip()), classifier.evidence(text)

    # Hash the host and path so that the join keys are never null.
    site_keys = [
        F.xxhash64(host).alias("host"),
        F.xxhash64(host, F.lit("/"), path).alias("path"),
    ]
    texts = docs.select(
        document_key(host, path).alias("key"), *site_keys, text_bytes().alias("text")
    )
    schema = f"key {KEY_TYPE}, host bigint, path bigint, has_words boolean, evidence array<double>"
    faults = list(classifier.models)
    evidence = {fault: F.col("evidence")[i] for i, fault in enumerate(faults)}
    text_posteriors = {
        f"text_{fault}": _posterior(F.lit(model.base_rate), evidence[fault])
        for fault, model in classifier.models.items()
    }
    with workspace(docs.sparkSession, "quality") as scratch:
        classified = scratch.stage(
            map_rows(texts, classify, schema).withColumns(text_posteriors)
        )
        site_totals = scratch.stage(_site_totals(classified, faults))
        priors = {fault: _site_rate(site_totals, fault) for fault in faults}
        posteriors = {
            fault: _posterior(priors[fault], evidence[fault]) for fault in faults
        }
        score = reduce(mul, [1 - posterior for posterior in posteriors.values()])
        return stage(
            lookup_join(classified, site_totals.drop("host"), "path").select(
                "key",
                score.alias("score"),
                (F.col("has_words") & (score >= min_score)).alias("kept"),
                *[posteriors[fault].alias(f"p_{fault}") for fault in faults],
                *[priors[fault].alias(f"site_{fault}") for fault in faults],
            )
        )


def _posterior(prior: Column, log_likelihood_ratio: Column) -> Column:
    prior = F.least(F.greatest(prior, F.lit(_MIN_RATE)), F.lit(1 - _MIN_RATE))
    return 1 / (1 + (1 / prior - 1) * F.exp(-log_likelihood_ratio))


def _site_totals(classified: DataFrame, faults: Sequence[str]) -> DataFrame:
    """Aggregate document counts and expected fault counts for each path and its host."""
    path_totals = classified.groupBy("host", "path").agg(
        F.count("*").alias("n_path"),
        *[F.sum(f"text_{fault}").alias(f"path_{fault}") for fault in faults],
    )
    return with_group_aggregates(
        path_totals,
        ["host"],
        F.count("*").alias("siblings"),
        F.sum("n_path").alias("n_host"),
        *[F.sum(f"path_{fault}").alias(f"host_{fault}") for fault in faults],
    )


def _site_rate(site_totals: DataFrame, fault: str) -> Column:
    """Return the leave-one-out posterior fault rate of each document's path."""
    n_path = F.col("n_path")
    n_host = F.col("n_host")
    siblings = F.col("siblings")
    doc_faults, path_faults, host_faults = (
        F.col(f"{level}_{fault}") for level in ("text", "path", "host")
    )
    host_mean = host_faults / n_host
    moments = site_totals.agg(
        F.sum(n_path).alias("documents"),
        F.sum(path_faults).alias("faulty"),
        F.sum(1 / siblings).alias("hosts"),
        F.sum(n_path * n_host.cast("double")).alias("host_sizes_squared"),
        F.sum(n_path * host_mean**2).alias("host_squares"),
        F.sum(n_path * (path_faults / n_path - host_mean) ** 2).alias("path_scatter"),
        F.sum(host_mean * (1 - host_mean) * (1 - 1 / siblings)).alias("path_if_alike"),
        F.sum(host_mean * (1 - host_mean) * n_path * (1 - n_path / n_host)).alias(
            "path_if_pure"
        ),
    ).first()
    if not moments.documents:
        return F.lit(0.0)
    rate = moments.faulty / moments.documents
    host_strength = _prior_strength(
        moments.host_squares - moments.documents * rate**2,
        rate * (1 - rate) * (moments.hosts - 1),
        rate
        * (1 - rate)
        * (moments.documents - moments.host_sizes_squared / moments.documents),
    )
    path_strength = _prior_strength(
        moments.path_scatter, moments.path_if_alike, moments.path_if_pure
    )
    # Exclude the path's documents from its host's rate to avoid double counting.
    host_rate = (host_strength * rate + host_faults - path_faults) / (
        host_strength + n_host - n_path
    )
    return (path_strength * host_rate + path_faults - doc_faults) / (
        path_strength + n_path - 1
    )


def _prior_strength(
    scatter: float, binomial_scatter: float, max_scatter: float
) -> float:
    """Estimate the parent rate's weight as a pseudo-count (beta-binomial method of moments).

    ``scatter`` is the weighted sum of squared deviations of the child rates. It lies between
    ``binomial_scatter``, expected from sampling noise if all children share one rate, and
    ``max_scatter``, reached if each child is entirely faulty or entirely clean.
    """
    if scatter <= binomial_scatter + 1e-9:
        return _STRONGEST_PRIOR
    return min(
        max((max_scatter - scatter) / (scatter - binomial_scatter), _WEAKEST_PRIOR),
        _STRONGEST_PRIOR,
    )
