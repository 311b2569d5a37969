"""Find licence notices with a trained paragraph classifier, and confirm them against templates.

The features are the unigrams and bigrams of the templates, so the model's size depends only on the templates. It is
trained with Spark's logistic regression and applied with built-in functions, by joining n-grams to their weights.
"""

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsehouse.functions.arrays import (
    bind_once,
    count_below,
    coalesce_to_empty,
    optimization_barrier,
    runs,
    struct_of,
)
from pulsehouse.llm.corpus import document_key, sample_training_rows
from pulsehouse.llm.license_texts import STOP_WORDS, HARD_NEGATIVES, LICENSE_TEMPLATES
from pulsehouse.llm.scratch import ScratchDirectory
from pulsehouse.operators.joins import lookup_join

UNKNOWN = "unknown"

_WORD_PATTERN = "[a-z0-9]+"
_NUM_VARIANTS = 60
_WORD_DROPOUT_PERCENT = 8
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0, 3.0)
_UNKNOWN_BIASES = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated multinomial logistic regression. `weights` and `intercepts` are in the order of `classes`."""

    templates: Mapping[str, Sequence[str]]
    weights: Mapping[str, Sequence[float]]
    intercepts: Sequence[float]
    temperature: float = 1.0
    unknown_bias: float = 0.0

    @property
    def classes(self) -> list[str]:
        """The class labels: `unknown`, followed by the licence families."""
        return [UNKNOWN, *self.templates]


def train_license_model(
    background: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
    lookalikes: Sequence[str] = HARD_NEGATIVES,
    max_background: int = 500,
) -> LicenseModel:
    """Train and calibrate a licence classifier on augmented variants of each family's `templates`.

    The `unknown` class is trained on the hard negatives in `lookalikes`, short template fragments, and paragraphs with
    no template bigram from a hash-based sample of at most `max_background` documents of `background`. A quarter of the
    variants is held out to select the temperature and `unknown` bias that minimise log loss.
    """
    vocabulary = sorted(
        {
            gram
            for texts in templates.values()
            for text in texts
            for gram in _extract_template_ngrams(text)
        }
    )
    with ScratchDirectory(background.sparkSession) as scratch:
        sampled = sample_training_rows(
            background.select("doc_id", "text"), ["doc_id", "text"], max_background
        )
        negatives = _split_paragraphs(sampled, "\n").select(
            F.lit(0).alias("label"), _extract_ngrams(F.col("words"), vocabulary)
        )
        negatives = negatives.where(~F.exists("grams", lambda gram: gram.contains(" ")))
        negatives = negatives.withColumn("held_out", F.lit(False))
        variants = _generate_augmented_examples(
            background.sparkSession, [lookalikes, *templates.values()], vocabulary
        )
        examples = scratch.store(
            variants.unionByName(negatives).withColumn(
                "example", F.monotonically_increasing_id()
            )
        )

        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, inputCol="grams", outputCol="features"
        )
        regression = LogisticRegression(
            family="multinomial",
            regParam=1e-4,
            standardization=False,
            maxIter=60,
            tol=1e-4,
        )
        fitted = regression.fit(
            vectorizer.transform(examples.where(~F.col("held_out")))
        )
        weights = dict(
            zip(vocabulary, fitted.coefficientMatrix.toArray().T.round(4).tolist())
        )
        model = LicenseModel(
            templates, weights, fitted.interceptVector.toArray().round(4).tolist()
        )
        return _calibrate(model, examples.where("held_out"))


def classify_paragraphs(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_coverage: float = 0.7,
    separator: str = "\n",
) -> DataFrame:
    """Return likely licence notices as `document`, `paragraph`, `family`, `probability`, `coverage`, `confirmed`.

    Text is split on the regex `separator` into zero-indexed paragraphs. A paragraph is a notice if the probability of
    `unknown` is at most 1 - `min_probability`. It is reported under its most probable family, with ties going to the
    first in the model, and confirmed if it contains at least `min_coverage` of the n-grams of one of that family's
    templates. A paragraph may name several licences, so it is also reported under any other family with a fully
    covered template.

    By default paragraphs are lines. To detect wrapped notices, each pair of adjacent lines is then also classified, as
    is each run of consecutive lines that contain words. A notice confirmed only by such a multi-line passage is
    reported at the passage's first line.
    """
    vocabulary = list(model.weights)
    features = _extract_passages(
        docs, separator, [gram for gram in vocabulary if " " not in gram]
    )
    features = features.select(
        "document", "paragraph", "last", _extract_ngrams(F.col("words"), vocabulary)
    ).distinct()
    scored = _with_logits(features, model)
    scored = scored.withColumn(
        "chances",
        optimization_barrier(
            _calibrated_probabilities(
                F.lit(model.temperature), F.lit(model.unknown_bias)
            )
        ),
    )
    notices = scored.where(F.col("chances")[0] <= 1 - min_probability)

    def compute_coverage(class_index: int, family: str) -> Column:
        templates = [_extract_template_ngrams(text) for text in model.templates[family]]
        coverages = [
            F.size(F.array_intersect("grams", _string_array_literal(grams)))
            / len(grams)
            for grams in templates
        ]
        return struct_of(
            number=F.lit(class_index),
            family=F.lit(family),
            coverage=F.array_max(F.array(*coverages)),
        )

    family_probs = F.slice("chances", 2, len(model.templates))
    is_top_family = F.col("number") == F.array_position(
        family_probs, F.array_max(family_probs)
    )
    by_family = notices.select(
        "*",
        F.inline(
            F.array(
                *[compute_coverage(*pair) for pair in enumerate(model.templates, 1)]
            )
        ),
    )
    candidates = by_family.where(is_top_family | (F.col("coverage") == 1)).select(
        "document",
        "paragraph",
        "last",
        "family",
        F.round(F.col("chances")[F.col("number")], 4).alias("probability"),
        "coverage",
        (F.col("coverage") >= min_coverage).alias("confirmed"),
    )
    return _deduplicate_notices(
        candidates.where(F.col("confirmed") | (F.col("paragraph") == F.col("last")))
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, **options: float | str
) -> DataFrame:
    """Return each row's `doc_id`, `license`, confirmed `families`, and `notices` from `classify_paragraphs`.

    `license` is the confirmed family with the highest probability, with ties going to the name that sorts last. It is
    `unknown` if no family is confirmed, including for null or empty text.
    """
    notices = classify_paragraphs(docs, model, **options)
    confirmed = F.when(F.col("confirmed"), F.struct("probability", "family"))
    doc_licenses = notices.groupBy("document").agg(
        F.max(confirmed).family.alias("license"),
        F.sort_array(F.collect_set(confirmed.family)).alias("families"),
        F.sort_array(F.collect_list(F.struct(*notices.columns[1:]))).alias("notices"),
    )
    return lookup_join(
        docs.select(document_key().alias("document")), doc_licenses, ["document"]
    ).select(
        "document.doc_id",
        F.ifnull("license", F.lit(UNKNOWN)).alias("license"),
        coalesce_to_empty(F.col("families")).alias("families"),
        coalesce_to_empty(F.col("notices")).alias("notices"),
    )


def _extract_template_ngrams(text: str) -> list[str]:
    words = re.findall(_WORD_PATTERN, text.lower())
    grams = [*zip(words), *zip(words, words[1:])]
    return sorted({" ".join(gram) for gram in grams if not STOP_WORDS.issuperset(gram)})


def _nested_literal(value: object, sql_type: str) -> Column:
    """Build a nested literal from JSON to avoid one JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def _string_array_literal(values: Sequence[str]) -> Column:
    return _nested_literal(values, "array<string>")


def _tokenise(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def _split_paragraphs(docs: DataFrame, separator: str) -> DataFrame:
    keyed = docs.select(document_key().alias("document"), "text")
    paragraphs = keyed.select(
        "document", F.posexplode(F.split("text", separator)).alias("paragraph", "part")
    )
    return paragraphs.select(
        "document",
        "paragraph",
        optimization_barrier(_tokenise(F.col("part"))).alias("words"),
    )


def _extract_passages(
    docs: DataFrame, separator: str, unigrams: Sequence[str]
) -> DataFrame:
    """Return passages containing any of `unigrams`, with their `words` and inclusive `paragraph` to `last` range."""
    paragraphs, hits = F.col("parts"), F.col("hits")

    def find_indices(predicate: Callable[[Column], Column]) -> Column:
        return F.array_compact(
            F.transform(paragraphs, lambda words, i: F.when(predicate(words), i))
        )

    def build_hit_spans(before: int, after: int) -> Column:
        return F.transform(
            hits, lambda index: struct_of(first=index - before, last=index + after)
        )

    def has_words(index: Column) -> Column:
        return F.size(F.get(paragraphs, index)) > 0

    def build_passage(span: Column) -> Column:
        words = F.flatten(
            F.slice(paragraphs, span.first + 1, span.last - span.first + 1)
        )
        return struct_of(paragraph=span.first, last=span.last, words=words)

    keyed = docs.select(document_key().alias("document"), "text")
    df = keyed.select(
        "document",
        optimization_barrier(F.transform(F.split("text", separator), _tokenise)).alias(
            "parts"
        ),
    )
    df = df.withColumn(
        "hits",
        optimization_barrier(
            find_indices(lambda words: F.exists(words, lambda w: w.isin(unigrams)))
        ),
    )
    spans = build_hit_spans(0, 0)
    if separator == "\n":
        pairs = F.concat(build_hit_spans(1, 0), build_hit_spans(0, 1))
        pairs = F.filter(
            pairs, lambda span: has_words(span.first) & has_words(span.last)
        )
        blocks = runs(find_indices(lambda words: F.size(words) > 0), 1)
        blocks = F.filter(
            blocks,
            lambda span: count_below(hits, span.first)
            < count_below(hits, span.last + 1),
        )
        spans = F.concat(spans, pairs, blocks)
    return df.where(F.size(hits) > 0).select(
        "document", F.inline(F.transform(spans, build_passage))
    )


def _deduplicate_notices(notices: DataFrame) -> DataFrame:
    """Drop passages made redundant by a confirmed notice inside them, and unconfirmed fragments of wrapped notices."""

    def is_strictly_within(inner: Column, outer: Column) -> Column:
        is_shorter = inner.last - inner.paragraph < outer.last - outer.paragraph
        return (
            (inner.paragraph >= outer.paragraph)
            & (inner.last <= outer.last)
            & is_shorter
        )

    def is_redundant(notice: Column, other: Column) -> Column:
        is_dominated = (notice.coverage < 1) & (notice.coverage <= other.coverage)
        return (
            is_strictly_within(other, notice)
            & other.confirmed
            & ((notice.family == other.family) | is_dominated)
        )

    def is_fragment(notice: Column, other: Column) -> Column:
        return (
            ~notice.confirmed
            & is_strictly_within(notice, other)
            & (notice.family == other.family)
        )

    def exclude(predicate: Callable[[Column, Column], Column]) -> Column:
        return F.filter(
            "found",
            lambda notice: ~F.exists("found", lambda other: predicate(notice, other)),
        )

    df = notices.groupBy("document").agg(
        F.collect_list(F.struct(*notices.columns[1:])).alias("found")
    )
    return (
        df.withColumn("found", exclude(is_redundant))
        .select("document", F.inline(exclude(is_fragment)))
        .drop("last")
    )


def _extract_ngrams(words: Column, vocabulary: Sequence[str]) -> Column:
    """Return the distinct unigrams and bigrams of `words` that are in `vocabulary`.

    Assumes that every vocabulary bigram contains at least one vocabulary unigram.
    """
    unigrams = [gram for gram in vocabulary if " " not in gram]

    def build_ngrams_at(index: Column) -> Column:
        before, word, after = (F.get(words, index + offset) for offset in (-1, 0, 1))
        return F.array(
            word, F.concat(before, F.lit(" "), word), F.concat(word, F.lit(" "), after)
        )

    positions = F.array_compact(
        F.transform(words, lambda word, i: F.when(word.isin(unigrams), i))
    )
    grams = F.filter(
        F.flatten(F.transform(positions, build_ngrams_at)),
        lambda gram: gram.isin(vocabulary),
    )
    return F.array_distinct(grams).alias("grams")


def _generate_augmented_examples(
    spark: SparkSession,
    texts_by_class: Sequence[Sequence[str]],
    vocabulary: Sequence[str],
) -> DataFrame:
    """Generate labelled variants of each text using word dropout and an occasional appended noise word.

    Short fragments of each text are also included, labelled `unknown`.
    """
    texts = [
        {"label": label, "text": text}
        for label, texts in enumerate(texts_by_class)
        for text in texts
    ]
    df = spark.range(_NUM_VARIANTS, numPartitions=1).select(
        "id", F.inline(_nested_literal(texts, "array<struct<label int, text string>>"))
    )
    df = df.withColumn("words", optimization_barrier(_tokenise(F.col("text"))))

    def hash_row(*salt: Column) -> Column:
        return F.abs(F.hash("id", "text", *salt) % 1_000_000)

    is_fragment = F.col("id") % 5 == 4
    fragment = F.slice(
        "words",
        hash_row() % F.size("words") + 1,
        F.lit(2) - F.col("id").cast("int") % 2,
    )
    noise_word = F.get(
        _string_array_literal([gram for gram in vocabulary if " " not in gram]),
        hash_row() % len(vocabulary),
    )
    augmented = F.array_append(
        F.filter("words", lambda _, i: hash_row(i) % 100 >= _WORD_DROPOUT_PERCENT),
        noise_word,
    )
    df = df.withColumn(
        "words",
        optimization_barrier(F.when(is_fragment, fragment).otherwise(augmented)),
    )
    label = F.when(is_fragment, 0).otherwise(F.col("label"))
    return df.select(
        label.alias("label"),
        _extract_ngrams(F.col("words"), vocabulary),
        (F.col("id") % 4 == 3).alias("held_out"),
    )


def _with_logits(df: DataFrame, model: LicenseModel) -> DataFrame:
    """Add `logits` computed from `grams`. Input rows must be distinct, and rows with no n-grams are dropped."""
    weight_entries = F.explode(
        _nested_literal(model.weights, "map<string, array<double>>")
    ).alias("gram", "weights")
    weights = df.sparkSession.range(1, numPartitions=1).select(weight_entries)
    terms = df.withColumn("gram", F.explode("grams")).join(F.broadcast(weights), "gram")
    logits = [
        F.sum(F.col("weights")[i]) + intercept
        for i, intercept in enumerate(model.intercepts)
    ]
    return terms.groupBy(*df.columns).agg(F.array(*logits).alias("logits"))


def _calibrated_probabilities(temperature: Column, unknown_bias: Column) -> Column:
    """Return the softmax of `logits` after applying temperature scaling and the `unknown` bias."""

    def exponentiate(logits: Column) -> Column:
        return F.transform(logits, lambda logit: F.exp(logit - F.array_max(logits)))

    def normalise(values: Column) -> Column:
        return F.transform(
            values,
            lambda value: value
            / F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x),
        )

    scaled = F.transform(
        "logits",
        lambda logit, i: logit / temperature
        + F.when(i == 0, unknown_bias).otherwise(0),
    )
    return bind_once(bind_once(scaled, exponentiate), normalise)


def _calibrate(model: LicenseModel, examples: DataFrame) -> LicenseModel:
    trials = _with_logits(examples, model).withColumn(
        "temperature", F.explode(F.lit(list(_TEMPERATURES)))
    )
    trials = trials.withColumn("unknown_bias", F.explode(F.lit(list(_UNKNOWN_BIASES))))
    loss = -F.log(
        _calibrated_probabilities(F.col("temperature"), F.col("unknown_bias"))[
            F.col("label")
        ]
        + 1e-12
    )
    losses = trials.groupBy("temperature", "unknown_bias").agg(
        F.round(F.avg(loss), 6).alias("loss")
    )
    best = losses.orderBy("loss", "temperature", "unknown_bias").first()
    return replace(model, temperature=best.temperature, unknown_bias=best.unknown_bias)
