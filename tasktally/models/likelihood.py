"""Todo completion probability: logistic regression on title words and owner statistics."""

import json
import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tasktally.functions.arrays import array_literal
from tasktally.functions.text import distinct_words
from tasktally.models.vocabulary import known_words
from tasktally.operators.activity import count_todos_by_owner
from tasktally.operators.joins import salted_join
from tasktally.operators.numbering import number_rows
from tasktally.operators.skew import find_hot_keys
from tasktally.session import (
    run_in_parallel,
    materialize,
    resolve_output_root,
    materialize_as_parquet,
)
from tasktally.sinks.editions import (
    next_version_path,
    publish_table,
    read_published_table,
)
from tasktally.sinks.files import save_table
from tasktally.sources.tables import read_todos, read_users

HOLDOUT_MODULUS = 5

# Peer features use the completion history of other users who share these columns with the owner.
_PEER_GROUP_COLUMNS = {"colleague_odds": "company_name", "neighbour_odds": "city"}

# A word is selected if its completion rate is this many standard errors from the overall rate.
_MIN_WORD_EVIDENCE = 3.5
# All selected words are used. Beyond this limit, words in the same feature slot share a weight.
_MAX_WORD_FEATURES = 1 << 20

# Round weights so that they don't depend on the order in which tasks sum gradients.
_WEIGHT_DECIMALS = 4
_LOG_ODDS_LIMIT = 15.0
_ODDS_NOISE = 0.05


@dataclass(frozen=True)
class CompletionModel:
    """Log-odds coefficients, per-word weights (``words``) and owner statistics (``records``)."""

    intercept: float
    owner_weights: dict[str, float]
    words: DataFrame
    records: DataFrame

    @classmethod
    def fit(cls, todos: DataFrame, users: DataFrame) -> "CompletionModel":
        """Fit the model on todos with a non-null ``completed`` label."""
        examples = todos.filter(F.col("completed").isNotNull())
        num_rows, num_done = examples.agg(F.count("*"), F.count_if("completed")).first()
        owner_stats, words = run_in_parallel(
            todos.sparkSession,
            lambda: materialize(_build_owner_stats(examples, users)),
            lambda: _select_word_features(examples, (num_done + 1) / (num_rows + 2)),
        )
        if num_done in (0, num_rows):
            zero_weights = words.select("word", F.lit(0.0).alias("weight"))
            return cls(
                math.log((num_done + 1) / (num_rows - num_done + 1)),
                {},
                zero_weights,
                owner_stats,
            )

        # Leave-one-out encoding: exclude a todo's label from its owner's stats to avoid leakage.
        # A little noise masks the residual leakage when one owner has nearly all todos.
        label = F.col("completed").cast("int")
        noise = F.xxhash64("request_id") / 2.0**63 * _ODDS_NOISE
        owner_features = {
            name: feature + noise
            for name, feature in _owner_features(label, 1 - label).items()
        }
        slots = F.sort_array(F.collect_set(F.col("slot") + len(owner_features))).alias(
            "slots"
        )
        word_slots = known_words(examples, words).groupBy("request_id").agg(slots)
        enriched = _join_owner_stats(examples, owner_stats).join(
            word_slots, "request_id", "left"
        )
        num_features = len(owner_features) + min(words.count(), _MAX_WORD_FEATURES)
        regression = LogisticRegression(
            regParam=2 / num_rows, standardization=False, tol=2e-3
        )
        model = regression.fit(
            _build_training_table(
                enriched, label, list(owner_features.values()), num_features
            )
        )
        weights = model.coefficients.toArray().round(_WEIGHT_DECIMALS).tolist()
        weight = array_literal(weights[len(owner_features) :], "double")[
            F.col("slot")
        ].alias("weight")
        return cls(
            round(model.intercept, _WEIGHT_DECIMALS),
            dict(zip(owner_features, weights)),
            materialize_as_parquet(words.select("word", weight)),
            owner_stats,
        )

    def score(self, todos: DataFrame) -> DataFrame:
        """Add ``probability``, which is strictly between 0 and 1 for any title and owner."""
        weight_sum = F.round(F.sum("weight"), _WEIGHT_DECIMALS).alias("word_odds")
        title_scores = (
            known_words(todos, self.words).groupBy("request_id").agg(weight_sum)
        )
        log_odds = self.intercept + F.coalesce("word_odds", F.lit(0.0))
        for name, feature in _owner_features().items():
            log_odds += self.owner_weights.get(name, 0.0) * feature
        log_odds = F.greatest(
            F.least(log_odds, F.lit(_LOG_ODDS_LIMIT)), F.lit(-_LOG_ODDS_LIMIT)
        )
        probability = (1 / (1 + F.exp(-log_odds))).alias("probability")
        enriched = _join_owner_stats(todos, self.records).join(
            title_scores, "request_id", "left"
        )
        return enriched.select(*todos.columns, probability)

    def save(self, path: str) -> None:
        """Save the model as three Parquet tables under ``path``."""
        spark = self.records.sparkSession
        version_paths = []
        for name, table in (("words", self.words), ("records", self.records)):
            version_dir = next_version_path(spark, f"{path}/{name}")
            save_table(table, version_dir)
            version_paths.append(version_dir.removeprefix(path))
        # Publish weights last, with their table versions, so an interrupted save can't mix models.
        weights = json.dumps([self.intercept, self.owner_weights, version_paths])
        weights_df = spark.range(0, 1, numPartitions=1).select(
            F.lit(weights).alias("weights")
        )
        publish_table(weights_df, f"{path}/weights")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CompletionModel":
        """Load a model written by ``save``."""
        *weights, version_paths = json.loads(
            read_published_table(spark, f"{path}/weights").first()[0]
        )
        return cls(
            *weights,
            *[
                spark.read.parquet(path + version_path)
                for version_path in version_paths
            ],
        )


def completion_likelihood(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model, save it to ``models/completion`` and score every stored todo.

    Every fifth request id is marked ``held_out`` and excluded from training, for evaluation.
    """
    held_out = F.col("request_id") % HOLDOUT_MODULUS == 0
    todos = read_todos(spark, data_dir).withColumn("held_out", held_out)
    model = CompletionModel.fit(
        todos.filter("not held_out"), read_users(spark, data_dir)
    )
    model.save(f"{resolve_output_root(spark, output_dir)}/models/completion")
    return model.score(todos).select(
        "request_id", "completed", "held_out", "probability"
    )


def _build_owner_stats(examples: DataFrame, users: DataFrame) -> DataFrame:
    """Compute done and open counts and peer-group log odds for every user and owner."""
    num_done = F.coalesce("completed_todos", F.lit(0))
    num_open = F.coalesce("todo_rows", F.lit(0)) - num_done
    counts = count_todos_by_owner(examples).join(users, "user_id", "full")
    counts = counts.select(
        "user_id",
        *_PEER_GROUP_COLUMNS.values(),
        num_done.alias("done"),
        num_open.alias("open"),
    )
    owner_stats = counts = materialize(counts)
    for feature, group_key in _PEER_GROUP_COLUMNS.items():
        peer_groups = counts.filter(F.col(group_key).isNotNull()).groupBy(group_key)
        totals = peer_groups.agg(
            F.sum("done").alias("all_done"), F.sum("open").alias("all_open")
        )
        peer_log_odds = _log_odds(
            F.col("all_done") - F.col("done"), F.col("all_open") - F.col("open")
        )
        hot_keys = find_hot_keys(counts, [group_key])
        owner_stats = salted_join(
            owner_stats, totals, [group_key], ["user_id"], hot=hot_keys
        )
        owner_stats = owner_stats.withColumn(feature, peer_log_odds).drop(
            *totals.columns
        )
    return owner_stats


def _select_word_features(examples: DataFrame, overall_rate: float) -> DataFrame:
    expected = F.count("*") * overall_rate
    z_score = F.abs(F.count_if("completed") - expected) / F.sqrt(
        expected * (1 - overall_rate) + 1
    )
    significant_words = (
        examples.select("completed", F.explode(distinct_words("title")).alias("word"))
        .groupBy("word")
        .agg(z_score.alias("evidence"))
        .filter(F.col("evidence") >= _MIN_WORD_EVIDENCE)
    )
    slot = ((F.col("row_no") - 1) % _MAX_WORD_FEATURES).cast("int").alias("slot")
    return materialize_as_parquet(
        number_rows(significant_words, ["word"]).select("word", slot)
    )


def _build_training_table(
    df: DataFrame, label: Column, owner_features: list[Column], num_features: int
) -> DataFrame:
    """Build labelled sparse vectors: ``owner_features``, then a 1 in each of a row's ``slots``.

    Vectors are written in their underlying struct format and read back as ``VectorUDT``. A
    ``VectorAssembler`` would name every slot in the plan, which takes minutes for a wide vector.
    """
    slots = F.coalesce("slots", F.array())
    vector = F.struct(
        F.lit(0).cast("byte").alias("type"),
        F.lit(num_features).alias("size"),
        F.concat(F.lit(list(range(len(owner_features)))), slots).alias("indices"),
        F.concat(
            F.array(owner_features), F.array_repeat(F.lit(1.0), F.size(slots))
        ).alias("values"),
    )
    path = resolve_output_root(df.sparkSession, None)
    df.select(label.alias("label"), vector.alias("features")).write.parquet(path)
    schema = StructType().add("label", "integer").add("features", VectorUDT())
    return df.sparkSession.read.schema(schema).parquet(path)


def _join_owner_stats(todos: DataFrame, owner_stats: DataFrame) -> DataFrame:
    return salted_join(
        todos, owner_stats, ["user_id"], ["request_id"], nulls_match=True
    )


def _owner_features(
    excluded_done: Column | int = 0, excluded_open: Column | int = 0
) -> dict[str, Column]:
    """Return the completion log odds of the owner and their peer groups, with nulls as 0."""
    owner_log_odds = _log_odds(
        F.col("done") - excluded_done, F.col("open") - excluded_open
    )
    features = {
        "own_odds": owner_log_odds,
        **{feature: F.col(feature) for feature in _PEER_GROUP_COLUMNS},
    }
    return {name: F.coalesce(value, F.lit(0.0)) for name, value in features.items()}


def _log_odds(num_done: Column, num_open: Column) -> Column:
    return F.log((num_done + 1) / (num_open + 1))
