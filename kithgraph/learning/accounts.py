"""Graph-based fake account detection and home city inference."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.values import (
    DAY,
    HOUR,
    normalize_text,
    period_index,
    rounded_sort_key,
)
from kithgraph.learning.classifier import Classifier, is_held_out
from kithgraph.operators.adjacency import direct_edges, link_counts, symmetrize_edges
from kithgraph.operators.events import distinct_adds
from kithgraph.operators.lineage import materialize_and_count, materialize, union_all
from kithgraph.operators.neighbours import Neighbours
from kithgraph.operators.skew import Lookup, text_width

# Propagation weight of an inferred city; a known city has weight 1.
INFERRED_LABEL_WEIGHT = 0.5
# Votes are scaled by 1 / ln(TYPICAL_DEGREE + voter degree): similar for most voters, low for hubs.
TYPICAL_DEGREE = 8


def detect_fake_accounts(
    members: DataFrame, adjacency: DataFrame, events: DataFrame, model_path: str
) -> DataFrame:
    """Train on members with a ``verdict`` and return ``(person, label, fake_score)`` for the rest.

    Fake accounts tend to be new, add friends in bursts and have few adds reciprocated. Held-out
    members are scored and keep their label, but are excluded from training.
    """
    add_events = distinct_adds(events)
    hourly_adds = add_events.groupBy(
        "person", period_index("occurred_at", HOUR)
    ).count()
    count_dfs = [
        link_counts(direct_edges(adjacency)).toDF(
            "person", "lists", "listed", "confirmed"
        ),
        link_counts(add_events).toDF("person", "adds", "added", "answered"),
        hourly_adds.selectExpr("person", "count AS hourly"),
    ]
    count_columns = [
        "lists",
        "listed",
        "confirmed",
        "adds",
        "added",
        "answered",
        "hourly",
    ]
    activity = (
        union_all(count_dfs)
        .groupBy("person")
        .agg(*(F.max(name).alias(name) for name in count_columns))
    )
    joined_at_micros = F.unix_micros("joined_at")
    features = {f"log_{name}": F.log1p(name) for name in count_columns} | {
        "log_age": F.log1p(
            (members.select(F.max(joined_at_micros)).scalar() - joined_at_micros) / DAY
        ),
        "unconfirmed_share": F.expr("(lists - confirmed) / (lists + 1)"),
        "unanswered_share": F.expr("(adds - answered) / (adds + 1)"),
        "has_city": normalize_text("city").isNotNull(),
    }
    label = F.expr("CASE verdict WHEN 'fake' THEN 1L WHEN 'genuine' THEN 0L END")
    examples = materialize(
        members.join(activity, "person", "left")
        .withColumns({"label": label, **features})
        .select("person", "label", *features)
    )
    is_training = F.isnotnull("label") & ~is_held_out()
    model = Classifier(model_path, list(features))
    model.train(examples.filter(is_training))
    scored = model.score(examples.filter(~is_training))
    return scored.selectExpr("person", "label", "probability AS fake_score")


def infer_city(
    adjacency: DataFrame, members: DataFrame, iterations: int = 3
) -> DataFrame:
    """Return ``(person, known_city, predicted_city)`` for held-out members and those without a city.

    Runs label propagation over undirected edges, seeded with the other members' hashed cities. In
    each iteration, a person takes the single label with the highest total vote weight and
    propagates it, weighted by its vote share. Members who receive no votes fall back to the most
    common city.
    """
    member_cities = members.select("person", normalize_text("city").alias("known_city"))
    is_training = F.isnotnull("known_city") & ~is_held_out()
    seeds, seed_count = materialize_and_count(
        member_cities.filter(is_training).withColumn("label", F.xxhash64("known_city"))
    )
    seed_lookup = Lookup(seeds.selectExpr("person AS friend"), seed_count)
    graph = Neighbours(
        seed_lookup.onto(
            symmetrize_edges(direct_edges(adjacency)), "friend", "left_anti"
        )
    )
    seed_votes = materialize(
        _propagate_votes(graph, seeds.selectExpr("person", "label", "1D AS weight"))
    )
    predictions = _select_top_label(seed_votes)
    for _ in range(1, iterations):
        inferred_labels = materialize(predictions).withColumn(
            "weight", INFERRED_LABEL_WEIGHT * F.col("weight")
        )
        predictions = _select_top_label(
            seed_votes.unionByName(_propagate_votes(graph, inferred_labels))
        )

    cities = seeds.groupBy("label").agg(
        F.min("known_city").alias("city"), F.count("*").alias("n")
    )
    most_common_city = (
        cities.orderBy(F.desc("n"), "city").limit(1).select("city").scalar()
    )
    predicted_cities = Lookup.of(cities, text_width("city")).onto(predictions, "label")
    return (
        member_cities.filter(~is_training)
        .join(predicted_cities, "person", "left")
        .select(
            "person",
            "known_city",
            F.coalesce("city", most_common_city).alias("predicted_city"),
        )
    )


def _propagate_votes(graph: Neighbours, labels: DataFrame) -> DataFrame:
    weight = F.col("weight") / F.ln(F.col("degree") + TYPICAL_DEGREE)
    return graph.step(labels).select("person", "label", weight.alias("weight"))


def _select_top_label(votes: DataFrame) -> DataFrame:
    """Return each person's top ``label``, with its share of their total vote weight as ``weight``."""
    vote_totals = votes.groupBy("person", "label").agg(F.sum("weight").alias("weight"))
    return vote_totals.groupBy("person").agg(
        F.max_by("label", F.struct(rounded_sort_key("weight"), "label")).alias("label"),
        (F.max("weight") / F.sum("weight")).alias("weight"),
    )
