"""Suggest destination customers for source customers that have no exact name match.

Names are compared in two forms: the full normalized name and its *core*, the two rarest words.
The core is robust to data entry variations in common words, such as abbreviating "Distribuidora" to
"Dist." or omitting "S.R.L.". Only pairs within edit distance 2 in one of the forms are candidates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from company_sync.concurrency import run_concurrently
from company_sync.functions.text import normalize_name, normalize_name_words
from company_sync.keys import DOCUMENT_KEY
from company_sync.models.folders import ModelFolder
from company_sync.operators.detection import filter_delivery_notes
from company_sync.operators.joins import min_by_key, having, lookup, union_all
from company_sync.operators.parties import build_customer_crosswalk, customer_matches
from company_sync.operators.spelling import find_fuzzy_matches
from company_sync.settings import SyncSettings
from company_sync.sources.company import Company
from company_sync.sources.literals import create_literal_df
from company_sync.sources.schemas import DOUBLE, STRING, schema
from company_sync.sources.scratch import Scratch

CORE_WORDS = 2
MIN_MATCH_SCORE = 0.5
# Negative examples pair a name with its alphabetical neighbour within a hash bucket of about this size.
NEIGHBOURHOOD_SIZE = 1000
WEIGHTS_SCHEMA = schema((STRING, "feature"), (DOUBLE, "weight"))


def suggest_spelling_matches(
    source: Company, destination: Company, scratch: Scratch
) -> DataFrame:
    """Pair each unmatched ``b_name`` with every ``a_name`` within edit distance 2 after normalization."""
    names = (
        union_all(
            [
                source["customer"],
                destination["customer"].withColumn("known", F.lit(True)),
            ]
        )
        .groupBy("razon_soci")
        .agg((F.count("known") > 0).alias("known"))
        .withColumn("form", normalize_name(F.col("razon_soci")))
    )
    names = scratch.keep(names, "folded_names").filter("form != ''")
    unmatched = names.filter("NOT known").selectExpr(
        "razon_soci AS b_name", "form AS probe"
    )
    known = names.filter("known").selectExpr("razon_soci AS a_name", "form AS target")
    fuzzy_matches = find_fuzzy_matches(unmatched, known, scratch)
    return (
        unmatched.join(fuzzy_matches, "probe")
        .join(known, "target")
        .select("b_name", "a_name", "distance")
    )


def find_known_pairs(
    source: Company, destination: Company, settings: SyncSettings
) -> DataFrame:
    """Return the ``b_cod_client`` and ``a_cod_client`` pairs found on the same delivery note in both companies."""

    def get_customers(company: Company, column: str) -> DataFrame:
        headers = filter_delivery_notes(company["doc_header"], settings)
        return (
            headers.select(*DOCUMENT_KEY, F.col("cod_pro_cl").alias(column))
            .dropna()
            .distinct()
        )

    joined = get_customers(source, "b_cod_client").join(
        get_customers(destination, "a_cod_client"), DOCUMENT_KEY
    )
    return joined.select("b_cod_client", "a_cod_client").distinct()


def is_holdout_pair() -> Column:
    """Return whether a known pair is held out for evaluation: its source customer code ends in an odd digit."""
    return F.col("b_cod_client").rlike(r"[13579]\z")


class CustomerNames:
    """Customer names from both companies, normalized for matching.

    `source` has ``b_cod_client`` and the struct ``b``; `destination` has ``a_cod_client`` and ``a``.
    Each struct holds a name's ``words``, its full normalized form (``whole``) and its ``core``.
    """

    def __init__(self, source: Company, destination: Company, scratch: Scratch):
        sides = {"b": source, "a": destination}
        customers = union_all(
            [
                sides[side]["customer"].dropna().withColumn("side", F.lit(side))
                for side in sides
            ]
        )
        customers = customers.select(
            "side",
            "cod_client",
            normalize_name_words(F.col("razon_soci")).alias("words"),
        ).distinct()
        customers = scratch.keep(customers.filter("size(words) > 0"), "customer_words")

        tokens = (
            customers.select("side", "words")
            .distinct()
            .withColumn("word", F.explode(F.array_distinct("words")))
        )
        # A matched name appears in both companies, so count per company to avoid double-counting its words.
        company_counts = (F.count_if(F.col("side") == side) for side in sides)
        frequencies = tokens.groupBy("word").agg(
            F.greatest(*company_counts).alias("frequency")
        )
        sort_key = F.struct("frequency", (-F.length("word")).alias("shortness"), "word")
        rarest_words = F.slice(F.sort_array(F.collect_set(sort_key)), 1, CORE_WORDS)[
            "word"
        ]
        cores = (
            lookup(tokens, frequencies, ["word"])
            .groupBy("words")
            .agg(rarest_words.alias("rarest"))
        )

        name_struct = F.struct(
            "words",
            F.array_join("words", "").alias("whole"),
            F.array_join(F.array_intersect("words", "rarest"), "").alias("core"),
        )
        names = lookup(customers, cores, ["words"]).select(
            "side", "cod_client", name_struct.alias("name")
        )
        names = scratch.keep(names, "customer_names")
        self.source, self.destination = (
            names.filter(F.col("side") == side).selectExpr(
                f"cod_client AS {side}_cod_client", f"name AS {side}"
            )
            for side in sides
        )

    def of_pairs(self, pairs: DataFrame) -> DataFrame:
        """Build ``b`` and ``a`` name examples from pairs of customer codes.

        Every name of each customer is paired with the other customer's first name in sort order. This
        covers all names in training while avoiding a cross join of the two customers' names.
        """

        def join_names(b_names: DataFrame, a_names: DataFrame) -> DataFrame:
            return lookup(
                lookup(pairs, b_names, ["b_cod_client"]), a_names, ["a_cod_client"]
            ).select("b", "a")

        first_b = min_by_key(self.source, ["b_cod_client"], ["b"])
        first_a = min_by_key(self.destination, ["a_cod_client"], ["a"])
        return (
            join_names(self.source, first_a)
            .union(join_names(first_b, self.destination))
            .distinct()
        )


def build_name_features() -> dict[str, Column]:
    """Build similarity features for the names ``a`` and ``b``, each ranging from 0 to 1."""

    def edit_similarity(form: str) -> Column:
        return 1 - F.levenshtein(f"a.{form}", f"b.{form}") / F.greatest(
            F.length(f"a.{form}"), F.length(f"b.{form}")
        )

    shared_word_count = F.size(F.array_intersect("a.words", "b.words"))
    return {
        "whole_spelling": edit_similarity("whole"),
        "core_spelling": edit_similarity("core"),
        "shared_words": shared_word_count / F.size(F.array_union("a.words", "b.words")),
        "contained_words": shared_word_count
        / F.least(F.size("a.words"), F.size("b.words")),
    }


@dataclass(frozen=True)
class MatchModel:
    """A logistic regression on `build_name_features`. With no weights it is untrained and scores every pair 0."""

    weights: dict[str, float]

    @classmethod
    def fit(
        cls, pairs: DataFrame, names: CustomerNames, scratch: Scratch
    ) -> MatchModel:
        """Train on the names of known `pairs` of customer codes and on hard negatives derived from them."""
        positives, positive_count = scratch.keep_measured(
            names.of_pairs(pairs), "right_pairs", F.count("*")
        )

        bucket = F.pmod(
            F.xxhash64("a", "b"), F.lit(positive_count // NEIGHBOURHOOD_SIZE + 1)
        )
        neighbours = positives.withColumn(
            "a", F.lag("a").over(Window.partitionBy(bucket).orderBy("a", "b"))
        )
        negatives = neighbours.filter("a.whole != b.whole").join(
            positives, ["b", "a"], "left_anti"
        )

        features = build_name_features()
        labelled = positives.withColumn("label", F.lit(1.0)).unionByName(
            negatives.withColumn("label", F.lit(0.0))
        )
        # Rounding to two decimals bounds the number of weighted rows, which keeps each training iteration cheap.
        rounded_features = [
            F.round(value, 2).alias(name) for name, value in features.items()
        ]
        examples = labelled.groupBy("label", *rounded_features).count()
        examples, has_both_labels = scratch.keep_measured(
            examples, "examples", F.min("label") < F.max("label")
        )
        if not has_both_labels:
            return cls({})
        vectors = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(examples)
        lr_model = LogisticRegression(weightCol="count", regParam=0.01, maxIter=25).fit(
            vectors
        )
        weights = {
            **dict(zip(features, lr_model.coefficients)),
            "intercept": lr_model.intercept,
        }
        # Round for reproducibility: the last digits depend on the order in which partial sums are merged.
        return cls(
            {feature: round(float(weight), 4) for feature, weight in weights.items()}
        )

    @classmethod
    def from_table(cls, weights: DataFrame) -> MatchModel:
        """Load a model from the rows produced by `as_table`."""
        return cls(dict(weights.take(len(build_name_features()) + 1)))

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the weights as a DataFrame for persistence."""
        rows = [
            {"feature": feature, "weight": weight}
            for feature, weight in self.weights.items()
        ]
        return create_literal_df(spark, WEIGHTS_SCHEMA, rows)

    def score(self) -> Column:
        """Return the probability that the names ``a`` and ``b`` belong to the same customer."""
        if not self.weights:
            return F.lit(0.0)
        margin = sum(
            value * self.weights[feature]
            for feature, value in build_name_features().items()
        )
        return 1 / (1 + F.exp(-margin - self.weights["intercept"]))


def find_unmatched_customers(source: Company, destination: Company) -> DataFrame:
    """Return the ``b_cod_client`` of source customers that have a name but no match in the crosswalk."""
    missing = build_customer_crosswalk(customer_matches(source, destination)).filter(
        "status = 'missing'"
    )
    named_customers = (
        source["customer"].dropna().withColumnRenamed("cod_client", "b_cod_client")
    )
    return having(missing, named_customers, ["b_cod_client"]).select("b_cod_client")


def predict_matches(
    customers: DataFrame, names: CustomerNames, model: MatchModel, scratch: Scratch
) -> DataFrame:
    """Return the best ``a_cod_client`` and its ``score`` for each source customer, or nulls if none qualifies."""

    def explode_name_forms(df: DataFrame, side: str, column: str) -> DataFrame:
        return df.withColumn(
            column,
            F.explode(F.array_distinct(F.array(f"{side}.whole", f"{side}.core"))),
        )

    customers = scratch.keep(
        customers.join(names.source, "b_cod_client", "left"), "unmatched"
    )
    probes = explode_name_forms(customers.select("b").dropna().distinct(), "b", "probe")
    targets = explode_name_forms(
        min_by_key(names.destination, ["a"], ["a_cod_client"]), "a", "target"
    )
    fuzzy_matches = find_fuzzy_matches(probes, targets, scratch)
    scored = (
        probes.join(fuzzy_matches, "probe")
        .join(targets, "target")
        .withColumn("doubt", -model.score())
    )

    ranking_cols = ["doubt", "a_cod_client"]
    best_by_name = min_by_key(
        scored.filter(-F.col("doubt") >= MIN_MATCH_SCORE), ["b"], ranking_cols
    )
    best_match = F.min(F.when(F.isnotnull("doubt"), F.struct(*ranking_cols)))
    return (
        lookup(customers, best_by_name, ["b"], "left")
        .groupBy("b_cod_client")
        .agg(
            best_match["a_cod_client"].alias("a_cod_client"),
            (-best_match["doubt"]).alias("score"),
        )
    )


def compute_hit_rate(
    predictions: DataFrame, pairs: DataFrame, destination: Company
) -> DataFrame:
    """Evaluate predictions against known `pairs`, returning one row: ``n_checked``, ``n_hits`` and ``hit_rate``."""
    named_customers = (
        destination["customer"].dropna().withColumnRenamed("cod_client", "a_cod_client")
    )
    ground_truth = having(pairs, named_customers, ["a_cod_client"]).withColumnRenamed(
        "a_cod_client", "partner"
    )
    evaluated = (
        ground_truth.join(predictions, "b_cod_client")
        .groupBy("b_cod_client")
        .agg(F.bool_or(F.col("a_cod_client").eqNullSafe(F.col("partner"))).alias("hit"))
    )
    return evaluated.agg(
        F.count("*").alias("n_checked"), F.count_if("hit").alias("n_hits")
    ).withColumn("hit_rate", F.try_divide("n_hits", "n_checked"))


def match_customers(
    source: Company,
    destination: Company,
    settings: SyncSettings,
    scratch: Scratch,
    folder: ModelFolder,
) -> DataFrame:
    """Predict matches for all unmatched customers with the stored model, training it first if none exists.

    The hit rate on the holdout pairs is recorded in the model store.
    """
    names, pairs, unmatched = run_concurrently(
        scratch.spark,
        lambda: CustomerNames(source, destination, scratch),
        lambda: scratch.keep(
            find_known_pairs(source, destination, settings), "known_pairs"
        ),
        lambda: scratch.keep(
            find_unmatched_customers(source, destination), "unmatched"
        ),
    )
    weights = folder.model(
        lambda: MatchModel.fit(
            pairs.filter(~is_holdout_pair()), names, scratch
        ).as_table(scratch.spark)
    )
    model = MatchModel.from_table(weights)
    predictions = scratch.keep(
        predict_matches(unmatched, names, model, scratch), "proposals"
    )
    folder.record(
        compute_hit_rate(predictions, pairs.filter(is_holdout_pair()), destination)
    )
    return predictions
