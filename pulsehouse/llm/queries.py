"""Queries that run each corpus operator with its production settings. Each takes (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsehouse.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, in_fold
from pulsehouse.llm.decontamination import find_contamination
from pulsehouse.llm.jaccard_join import jaccard_join
from pulsehouse.llm.language_id import identify_languages, train_language_model
from pulsehouse.llm.license_scan import scan_licenses, train_license_model
from pulsehouse.llm.line_dedup import deduplicate_lines
from pulsehouse.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from pulsehouse.llm.quality_neighbours import score_quality, train_neighbour_model
from pulsehouse.llm.quality_rules import evaluate_quality
from pulsehouse.llm.secret_scan import GENERIC_RULES, BlobLedger
from pulsehouse.llm.suffix_tree import score_texts, train_suffix_tree
from pulsehouse.session import new_scratch_path

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
GOOD_QUALITY_THRESHOLD = 0.3


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a data mix with a budget of 1.5 times the corpus size and at most two epochs per document."""
    return plan_mix(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE),
        budget_share=1.5,
        max_epochs=2,
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of an earlier line in the corpus."""
    docs = DOCUMENTS.load(spark, data_dir).select("doc_id", "text")
    return deduplicate_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the standard mix samples from each document, with its source's size and target."""
    return plan_standard_mix(DOCUMENTS.load(spark, data_dir)).report()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a suffix tree trained on 80% of the documents."""
    docs = DOCUMENTS.load(spark, data_dir)
    held_out = in_fold(1, 5)
    tree = train_suffix_tree(docs.where(~held_out))
    train_tokens = F.lit(tree.train_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, tree).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, with a digest of the matched item ids."""
    contamination = find_contamination(
        DOCUMENTS.load(spark, data_dir), BENCHMARK.load(spark, data_dir)
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    digest = F.sha2(item_ids_csv, 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated", "n_near"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and link count in the near-duplicate graph."""
    return jaccard_join(DOCUMENTS.load(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = DOCUMENTS.load(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = identify_languages(
        docs.select("doc_id", "text"), train_language_model(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence, all confirmed licence families, and candidate notice paragraphs."""
    docs = DOCUMENTS.load(spark, data_dir)
    return scan_licenses(docs, train_license_model(docs)).select(
        "doc_id",
        "license",
        F.array_join("families", ",").alias("families"),
        F.size("notices").cast("long").alias("n_notices"),
        F.to_json("notices").alias("notices"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents into a new ledger and return their secret spans, with counts and a digest of generic findings."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    scan_results = BlobLedger(spark, new_scratch_path(spark, "ledger")).scan(
        DOCUMENTS.load(spark, data_dir), ["doc_id"]
    )
    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return scan_results.select(
        "doc_id",
        *[
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        F.sha2(format_findings(filter_findings(*generic_kinds)), 256).alias(
            "base_sha256"
        ),
        format_findings(F.col("findings")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the baseline checks and its language/source thresholds."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluate_quality(DOCUMENTS.load(spark, data_dir)).select(
        "doc_id", *metric_columns, "base_failed", "kept", failed_rules
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a k-NN classifier trained on 80% of the labelled documents."""
    docs = DOCUMENTS.load(spark, data_dir)
    held_out = in_fold(0, 5)
    labels = (
        LABELS.load(spark, data_dir)
        .where(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    predicted = (
        (F.col("score") >= GOOD_QUALITY_THRESHOLD).cast("int").alias("predicted")
    )
    scored = score_quality(docs, train_neighbour_model(docs, labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "similarity"
    )
